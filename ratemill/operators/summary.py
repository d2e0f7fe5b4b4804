"""Data quality summary of the model inputs: four missing rates and two averages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.functions.dates import month_index, month_start
from ratemill.functions.numbers import mean_from_split_sums, split_sums, to_number
from ratemill.functions.text import is_blank, is_missing
from ratemill.operators.frames import unpivot
from ratemill.schemas import MODEL_INPUTS

_AVERAGED = ("annual_inc", "loan_amnt")

MEASURES = tuple(
    f"{name}_average" if name in _AVERAGED else f"{name}_missing_rate"
    for name in MODEL_INPUTS
)


def summarize(
    loans: DataFrame, *group_cols: str, own_blanks: bool = False
) -> DataFrame:
    """Compute `loan_rows` and the six measures in one pass, overall or per group. Stream-safe."""
    totals = summary_totals(loans, *group_cols, own_blanks=own_blanks)
    return totals.select(*group_cols, "loan_rows", *summary_measures())


def summary_totals(
    loans: DataFrame, *group_cols: str, own_blanks: bool = False
) -> DataFrame:
    """Compute additive counts and sums that can be rolled up before applying `summary_measures`.

    The existing history counts a value as missing when it is null or when the loan's *term* is
    blank. This remains the default to keep new rows comparable with old ones. With `own_blanks`,
    each column is checked for its own blank values instead.
    """
    totals = {"loan_rows": F.count("*")}
    for name in MODEL_INPUTS:
        value = F.col(name)
        if name in _AVERAGED:
            totals[f"{name}_high"], totals[f"{name}_low"] = split_sums(value)
            totals[f"{name}_numbers"] = F.count(value)
        else:
            blank = is_blank(value if own_blanks else F.col("term"))
            totals[f"{name}_missing"] = F.count_if(value.isNull() | blank)
    parsed = loans.withColumns({name: to_number(F.col(name)) for name in _AVERAGED})
    return parsed.groupBy(*group_cols).agg(
        *[total.alias(name) for name, total in totals.items()]
    )


def summary_measures() -> list[Column]:
    """Derive the measures from `summary_totals` columns; null where the denominator is zero."""
    measures = [
        (
            mean_from_split_sums(
                *[F.col(f"{name}_{part}") for part in ("high", "low", "numbers")]
            )
            if name in _AVERAGED
            else F.try_divide(f"{name}_missing", "loan_rows")
        )
        for name in MODEL_INPUTS
    ]
    return [measure.alias(name) for measure, name in zip(measures, MEASURES)]


def missing_rates_by_month(loans: DataFrame) -> DataFrame:
    """Compute missing rates per input and issue month; alert above 2x the prior 12-month rate."""
    monthly = loans.groupBy(month_start(F.col("issue_d")).alias("issue_month")).agg(
        F.count("*").alias("loan_rows"),
        *[F.count_if(is_missing(F.col(name))).alias(name) for name in MODEL_INPUTS],
    )
    month = F.col("issue_month")
    row_count = F.col("loan_rows")
    missing_count = F.col("value")
    month_window = Window.partitionBy("column_name").orderBy(month_index(month))
    prior_row_count, prior_missing_count = (
        F.when(month.isNotNull(), F.sum(count).over(month_window.rangeBetween(-12, -1)))
        for count in (row_count, missing_count)
    )
    rate = missing_count / row_count
    baseline = prior_missing_count / prior_row_count
    return unpivot(
        monthly, ["issue_month", "loan_rows"], MODEL_INPUTS, "column_name"
    ).select(
        month,
        "column_name",
        row_count,
        missing_count.alias("missing_rows"),
        rate.alias("missing_rate"),
        baseline.alias("baseline_rate"),
        (rate > 2 * baseline).eqNullSafe(True).alias("alert"),
    )
