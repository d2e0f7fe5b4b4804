"""Match predictions with the actual rates of the same loan and compute error metrics.

Errors are defined over *pairs*: every combination of a prediction and an actual with the same id.
Duplicate ids on both sides cause join fan-out, so the metrics never materialize the pairs. One side
is aggregated to a count, mean and variance per id, which gives the same sums in linear time.

`predictions` have `uuid` and `pred_int_rate`; `actuals` have `member_id` and `int_rate`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.operators.joins import shuffle_join, skew_safe_join, tiled_join
from ratemill.operators.running import running_totals


def prediction_pairs(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return every pair with its `squared_error`, for callers that need pair-level output."""
    rates = actuals.select(F.col("member_id").alias("uuid"), "int_rate")
    pairs = tiled_join(predictions.select("uuid", "pred_int_rate"), rates, "uuid")
    return pairs.withColumn("squared_error", squared_error("int_rate", "pred_int_rate"))


def squared_error(actual: str, predicted: str) -> Column:
    return F.pow(F.col(actual).cast("double") - F.col(predicted).cast("double"), 2)


def rated(actuals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return actuals with a non-null id and rate, renaming `member_id` to `uuid`."""
    valid = actuals.filter(
        F.col("member_id").isNotNull() & F.col("int_rate").isNotNull()
    )
    return valid.select(F.col("member_id").alias("uuid"), "int_rate", *passthrough_cols)


def summarize_per_id(df: DataFrame, value_col: str, *group_cols: str) -> DataFrame:
    """Aggregate `value_col` per `uuid` and `group_cols` into a statistics struct of the same name.

    `rows` counts all rows. `n`, `mean`, `variance`, `low` and `high` cover only non-null values.
    """
    value = F.col(value_col).cast("double")
    stats = F.struct(
        F.count("*").alias("rows"),
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    return df.groupBy("uuid", *group_cols).agg(stats.alias(value_col))


def errors_per_id(
    predictions: DataFrame, actuals: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute `pairs` and `mse` per id and combination of the `group_cols` in `actuals`."""
    predicted = summarize_per_id(predictions, "pred_int_rate")
    actual = summarize_per_id(rated(actuals, *group_cols), "int_rate", *group_cols)
    return shuffle_join(predicted, actual, "uuid").select(
        "uuid", *group_cols, *pair_errors()
    )


def pair_errors() -> tuple[Column, Column]:
    """Derive `pairs` and `mse` from an id's `pred_int_rate` and `int_rate` statistics structs."""
    predicted = F.col("pred_int_rate")
    actual = F.col("int_rate")
    mse = (
        F.pow(actual["mean"] - predicted["mean"], 2)
        + actual["variance"]
        + predicted["variance"]
    )
    return (predicted["n"] * actual["n"]).alias("pairs"), mse.alias("mse")


def with_match_stats(df: DataFrame, matches: DataFrame, value_col: str) -> DataFrame:
    """Inner join `df` to the per-`uuid` summary statistics of `value_col` in `matches`.

    Adds the columns `pairs`, `mean`, `variance`, `low` and `high`.
    """
    stats = (
        summarize_per_id(matches, value_col)
        .select("uuid", f"{value_col}.*")
        .drop("rows")
    )
    return skew_safe_join(df, stats.withColumnRenamed("n", "pairs"), "uuid")


def mse_at(point: Column) -> Column:
    """Compute the MSE between `point` and the matched values. Requires `with_match_stats`."""
    return F.pow(point.cast("double") - F.col("mean"), 2) + F.col("variance")


def rank_among_matches(
    points: DataFrame, matches: DataFrame, value_col: str
) -> DataFrame:
    """Count the matches `below` and `above` the double column `at`, and compute their `mae`.

    `points` must have the columns from `with_match_stats`. These are sufficient unless the matched
    values differ and `at` is within their range. Those few points are joined to running totals of
    their id's matches. Both inputs are scanned more than once.
    """
    point, low, high, pair_count, mean = map(
        F.col, ("at", "low", "high", "pairs", "mean")
    )
    needs_totals = (low < high) & point.between(low, high)
    resolved = points.filter(~needs_totals).select(
        "*",
        F.when(point > high, pair_count).otherwise(0).alias("below"),
        F.when(point < low, pair_count).otherwise(0).alias("above"),
        F.abs(point - mean).alias("mae"),
    )

    unresolved = points.filter(needs_totals)
    value_counts = (
        skew_safe_join(
            matches, unresolved.select("uuid").distinct(), "uuid", "left_semi"
        )
        .select(
            "uuid", F.col(value_col).cast("double").alias("at"), F.lit(1).alias("n")
        )
        .union(unresolved.select("uuid", "at", F.lit(0)))
        .groupBy("uuid", "at")
        .agg(F.sum("n").alias("n"), (F.sum("n") * point).alias("sum"))
    )
    totals = running_totals(value_counts, ["uuid"], "at", ["n", "sum"])
    cum_count = F.col("n_upto")
    return resolved.union(
        shuffle_join(unresolved, totals, ["uuid", "at"]).select(
            *points.columns,
            cum_count - F.col("n"),
            pair_count - cum_count,
            mean - point + 2 * (point * cum_count - F.col("sum_upto")) / pair_count,
        )
    )
