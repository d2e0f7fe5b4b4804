"""Data drift metrics that compare a current table with a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.functions.numbers import psi_term
from ratemill.operators.frames import values_to_df, unpivot
from ratemill.operators.running import running_totals
from ratemill.workspace import materialize

_SIDES = ("baseline", "current")


def population_stability_index(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's PSI, with baseline and current row counts per bin.

    Baseline deciles are the inclusive upper bin edges; duplicate edges collapse into one bin.
    Nulls go in bin -1. The result is empty if either input is empty.
    """
    counts = materialize(_value_counts(baseline, current, features))
    non_null = counts.dropna(subset="value")
    cumulative = running_totals(
        non_null, ["feature"], "value", ["baseline"], few_keys=True
    )
    rows_below = F.col("baseline_upto") - F.col("baseline")
    decile = F.call_function(
        "div", rows_below * 10, F.greatest("baseline_total", F.lit(1))
    )
    null_bins = counts.filter(F.col("value").isNull()).select(
        "feature", F.lit(-1), *_SIDES
    )
    bins = (
        cumulative.select(
            "feature", F.least(decile, F.lit(9)).alias("deciles_below"), *_SIDES
        )
        .union(null_bins)
        .groupBy("feature", "deciles_below")
        .agg(*[F.sum(side).alias(f"{side}_rows") for side in _SIDES])
    )

    window = Window.partitionBy("feature")
    bin_index = (
        F.count_if(F.col("deciles_below") >= 0).over(window.orderBy("deciles_below"))
        - 1
    )
    proportions = {
        side: F.try_divide(f"{side}_rows", F.sum(f"{side}_rows").over(window))
        for side in _SIDES
    }
    return (
        bins.withColumns({"bin": bin_index.cast("int"), **proportions})
        .dropna(subset=_SIDES)
        .withColumn("psi", F.sum(psi_term(*map(F.col, _SIDES))).over(window))
        .select("feature", "bin", "baseline_rows", "current_rows", "psi")
    )


def ks_distances(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance and the lowest value reaching it."""
    counts = _value_counts(baseline, current, features).dropna(subset="value")
    cumulative = running_totals(counts, ["feature"], "value", _SIDES, few_keys=True)

    # Compare CDF differences as integers over a common denominator so that ties are exact.
    cum_counts, totals = (
        [F.col(f"{side}_{suffix}").cast("decimal(18,0)") for side in _SIDES]
        for suffix in ("upto", "total")
    )
    cdf_diff = F.abs(cum_counts[0] * totals[1] - cum_counts[1] * totals[0])
    max_diffs = cumulative.groupBy("feature", "baseline_total", "current_total").agg(
        F.min(F.struct((-cdf_diff).alias("minus_gap"), "value")).alias("widest")
    )
    denominator = (totals[0] * totals[1]).cast("double")
    feature_names = values_to_df(baseline.sparkSession, "feature", features)
    return feature_names.join(max_diffs, "feature", "left").select(
        "feature",
        *[
            F.coalesce(f"{side}_total", F.lit(0)).alias(f"{side}_values")
            for side in _SIDES
        ],
        F.try_divide(F.abs("widest.minus_gap").cast("double"), denominator).alias("ks"),
        F.when(denominator > 0, F.col("widest.value")).alias("at_value"),
    )


def category_shifts(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare category counts and proportions, flagging categories that appeared or disappeared."""
    baseline_rows, current_rows = map(F.col, _SIDES)
    return _value_counts(baseline, current, columns).select(
        F.col("feature").alias("column_name"),
        F.col("value").alias("category"),
        baseline_rows.alias("rows_1"),
        current_rows.alias("rows_2"),
        F.try_divide(baseline_rows, baseline.agg(F.count("*")).scalar()).alias(
            "share_1"
        ),
        F.try_divide(current_rows, current.agg(F.count("*")).scalar()).alias("share_2"),
        F.when(baseline_rows == 0, "new")
        .when(current_rows == 0, "gone")
        .otherwise("both")
        .alias("status"),
    )


def _value_counts(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count each feature value, including null, in `baseline` and in `current`."""
    combined = baseline.select(*features, F.lit(False).alias("is_current")).union(
        current.select(*features, F.lit(True))
    )
    is_current = F.col("is_current")
    return (
        unpivot(combined, ["is_current"], features, "feature")
        .groupBy("feature", "value")
        .agg(
            F.count_if(~is_current).alias("baseline"),
            F.count_if(is_current).alias("current"),
        )
    )
