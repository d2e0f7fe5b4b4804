"""Reports on valid requests to the prediction service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.functions.credit import (
    GRADE_POINTS,
    INCOME_EPSILON,
    POINTS_PER_STEP,
    UNGRADED_POINTS,
)
from ratemill.functions.numbers import ceil_div
from ratemill.models.ensemble import Ensemble
from ratemill.models.scoring import score_with_models
from ratemill.operators.frames import unpivot
from ratemill.operators.running import running_totals, value_at_rank
from ratemill.schemas import HOME_PATTERNS


def percentile_ranges(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact 1st (`low`) and 99th (`high`) percentiles, skipping all-null features."""
    counts = (
        unpivot(features, [], columns, "feature")
        .dropna(subset="value")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("rows"))
    )
    total = F.col("rows_total")
    return (
        running_totals(counts, ["feature"], "value", ["rows"], few_keys=True)
        .groupBy("feature")
        .agg(
            value_at_rank("value", "rows", ceil_div(total, 100))
            .cast("double")
            .alias("low"),
            value_at_rank("value", "rows", ceil_div(99 * total, 100))
            .cast("double")
            .alias("high"),
        )
    )


def skew_by_caller(
    requests: DataFrame, features: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count request values that are null or outside the loans' p1-p99, per caller and feature."""
    value = F.col("value")
    # Safe to broadcast: there is one row per feature, regardless of the number of loans.
    ranges = F.broadcast(percentile_ranges(features, columns))
    return (
        unpivot(requests, ["caller_id"], columns, "feature")
        .join(ranges, "feature", "left")
        .groupBy("caller_id", "feature")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(value.isNull()).alias("missing_values"),
            F.count_if(value < F.col("low")).alias("below_range"),
            F.count_if(value > F.col("high")).alias("above_range"),
            F.avg(value).alias("mean_value"),
        )
    )


def find_inconsistent_requests(
    requests: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return parsed requests that violate the feature formulas. Nulls are never flagged."""
    yearly_repayment = F.try_divide("loan_amnt", F.col("term") / 12)
    expected_ratio = F.try_divide(
        yearly_repayment, F.col("annual_inc") + float(INCOME_EPSILON)
    )
    rating = F.col("cc_rating")
    lowest = min(GRADE_POINTS.values())
    highest = max(GRADE_POINTS.values()) + 9 * POINTS_PER_STEP
    is_graded = rating.between(lowest, highest) & (rating % POINTS_PER_STEP == 0)
    home_flag_count = sum(
        F.when(F.col(name) > 0, 1).otherwise(0) for name in HOME_PATTERNS
    )
    flags = {
        "wrong_ratio": F.abs(F.col("debt_inc_ratio") - expected_ratio) > tolerance,
        "wrong_rating": ~is_graded & (rating != UNGRADED_POINTS),
        "several_homes": home_flag_count > 1,
    }
    return requests.select(
        "request_id",
        "caller_id",
        "debt_inc_ratio",
        expected_ratio.alias("expected_ratio"),
        *[flag.eqNullSafe(True).alias(name) for name, flag in flags.items()],
    ).filter(" OR ".join(flags))


def rate_transitions(
    requests: DataFrame, live: Ensemble, candidate: Ensemble
) -> DataFrame:
    """Count transitions between whole-percent rate bands from `live` to `candidate` predictions."""
    scored = score_with_models(requests, {"live": live, "candidate": candidate})
    abs_change = F.abs(F.col("candidate").cast("double") - F.col("live").cast("double"))
    bands = [
        F.floor(name).cast("int").alias(f"{name}_band")
        for name in ("live", "candidate")
    ]
    return scored.groupBy(*bands).agg(
        F.count("*").alias("requests"),
        F.count_distinct("caller_id").alias("callers"),
        F.avg(abs_change).alias("mean_abs_change"),
        F.max(abs_change).alias("max_abs_change"),
    )
