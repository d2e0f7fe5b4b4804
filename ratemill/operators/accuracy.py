"""Error metrics for predicted versus actual interest rates, overall and by segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.functions.dates import month_index, month_start
from ratemill.functions.numbers import ceil_div, weighted_mean
from ratemill.functions.text import concat_matching_names
from ratemill.operators.joins import lookup_join, shuffle_join
from ratemill.operators.pairs import (
    errors_per_id,
    mse_at,
    pair_errors,
    rank_among_matches,
    rated,
    summarize_per_id,
    with_match_stats,
)
from ratemill.operators.running import running_totals
from ratemill.workspace import materialize


def mean_squared_error(
    predictions: DataFrame, actuals: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute `pairs` and `mse`, optionally by columns of `actuals`. `mse` is null with no pairs."""
    return (
        errors_per_id(predictions, actuals, *group_cols)
        .groupBy(*group_cols)
        .agg(*weighted_mean_aggregates("mse"))
    )


def weighted_mean_aggregates(*metric_cols: str) -> list[Column]:
    """Build aggregates for the sum of `pairs` and the mean of each metric weighted by `pairs`."""
    pair_count = F.col("pairs")
    total_pairs = F.coalesce(F.sum(pair_count), F.lit(0)).alias("pairs")
    return [
        total_pairs,
        *[weighted_mean(F.col(name), pair_count).alias(name) for name in metric_cols],
    ]


def error_by_month(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute MSE per issue month and over the trailing 12 calendar months, including that month."""
    actuals_with_month = actuals.withColumn(
        "issue_month", month_start(F.col("issue_d"))
    )
    month = F.col("issue_month")
    pair_count = F.col("pairs")
    # The window input is already aggregated to one row per month, so its partitions stay small.
    trailing_window = (
        Window.partitionBy(month.isNull())
        .orderBy(month_index(month))
        .rangeBetween(-11, 0)
    )
    trailing_pairs = F.when(month.isNotNull(), F.sum(pair_count).over(trailing_window))
    return mean_squared_error(predictions, actuals_with_month, "issue_month").select(
        "*",
        trailing_pairs.alias("trailing_pairs"),
        (F.sum(pair_count * F.col("mse")).over(trailing_window) / trailing_pairs).alias(
            "trailing_mse"
        ),
    )


def error_by_segments(
    predictions: DataFrame, actuals: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Cube error metrics by the actuals' `segment_cols`; `grouped_by` labels each grouping set."""
    predictions = materialize(predictions.select("uuid", "pred_int_rate"))
    actual_rates = rated(actuals, *segment_cols).withColumn(
        "at", F.col("int_rate").cast("double")
    )
    actual_rates = materialize(
        with_match_stats(actual_rates.drop("int_rate"), predictions, "pred_int_rate")
    )
    metric_cols = ("mean_actual", "mean_predicted", "mse", "mae")
    segment_metrics = (
        rank_among_matches(actual_rates, predictions, "pred_int_rate")
        .withColumn("mse", mse_at(F.col("at")))
        .withColumnsRenamed({"at": "mean_actual", "mean": "mean_predicted"})
        .groupBy(*segment_cols)
        .agg(*weighted_mean_aggregates(*metric_cols))
    )

    # A cube over empty input has no grand total, so add a zero-weight row to guarantee one.
    zero_weight_row = actuals.sparkSession.range(1, numPartitions=1).toDF("pairs")
    grouping_label = concat_matching_names(
        {name: F.grouping(name) == 0 for name in segment_cols}
    )
    grouped_by = F.col("grouped_by")
    return (
        segment_metrics.unionByName(zero_weight_row, allowMissingColumns=True)
        .cube(*segment_cols)
        .agg(
            grouping_label.alias("grouped_by"), *weighted_mean_aggregates(*metric_cols)
        )
        .filter((F.col("pairs") > 0) | (grouped_by == ""))
        .replace("", "all", subset=["grouped_by"])
        .select(grouped_by, *segment_cols, "pairs", *metric_cols)
    )


def error_by_prediction(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute `pairs`, `mean_actual` and `mse` for each prediction matched to an actual rate."""
    predicted_rate = F.col("pred_int_rate")
    return with_match_stats(
        predictions.select("uuid", predicted_rate), rated(actuals), "int_rate"
    ).select(
        predicted_rate,
        "pairs",
        F.col("mean").alias("mean_actual"),
        mse_at(predicted_rate).alias("mse"),
    )


def calibration_deciles(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compare predicted and actual rates by pair-weighted prediction decile. Ties share a decile."""
    metrics_by_prediction = materialize(
        error_by_prediction(predictions, actuals)
        .groupBy("pred_int_rate")
        .agg(*weighted_mean_aggregates("mean_actual", "mse"))
    )
    decile = ceil_div(10 * F.col("pairs_upto"), F.col("pairs_total")).cast("int")
    total_pairs, *mean_aggs = weighted_mean_aggregates(
        "mean_predicted", "mean_actual", "mse"
    )
    return (
        running_totals(metrics_by_prediction, [], "pred_int_rate", ["pairs"])
        .withColumn("mean_predicted", F.col("pred_int_rate"))
        .groupBy(decile.alias("decile"))
        .agg(
            total_pairs,
            F.min("pred_int_rate").alias("min_predicted"),
            F.max("pred_int_rate").alias("max_predicted"),
            *mean_aggs,
        )
    )


def largest_errors(
    predictions: DataFrame, actuals: DataFrame, group_col: str, top: int
) -> DataFrame:
    """Return the `top` distinct pairs with the largest absolute error per `group_col` value.

    An actual's largest error is against the minimum or maximum prediction for its ID. Only the
    `top` actuals ranked by that error can appear in the result, and only with the `top` lowest or
    highest predictions for their ID, so both sides are pruned to those rows before the join.
    """
    predictions = materialize(predictions.select("uuid", "pred_int_rate"))
    actual_rate = F.col("int_rate").cast("double")
    error_window = Window.partitionBy(group_col).orderBy(
        F.col("abs_error").desc(), "uuid", "pred_int_rate", "int_rate"
    )

    def select_top_errors(pairs: DataFrame) -> DataFrame:
        return (
            pairs.withColumn(
                "abs_error", F.abs(actual_rate - F.col("pred_int_rate").cast("double"))
            )
            .withColumn("position", F.row_number().over(error_window))
            .filter(F.col("position") <= top)
        )

    min_pred, max_pred = F.col("low"), F.col("high")
    farthest_pred = F.when(
        F.abs(actual_rate - min_pred) >= F.abs(actual_rate - max_pred), min_pred
    ).otherwise(max_pred)
    candidates = with_match_stats(
        rated(actuals, group_col).distinct(), predictions, "pred_int_rate"
    )
    top_actuals = materialize(
        select_top_errors(candidates.withColumn("pred_int_rate", farthest_pred)).select(
            group_col, "uuid", "int_rate"
        )
    )

    extremes_window = Window.partitionBy("uuid", "side").orderBy(
        F.col("pred_int_rate") * F.col("side")
    )
    extreme_predictions = (
        lookup_join(predictions, top_actuals, "uuid", "left_semi")
        .distinct()
        .withColumn("side", F.explode(F.lit([-1, 1])))
        .withColumn("nth", F.row_number().over(extremes_window))
        .filter(F.col("nth") <= top)
    )
    pairs = shuffle_join(
        extreme_predictions.select(*predictions.columns).distinct(), top_actuals, "uuid"
    )
    return select_top_errors(pairs).select(
        group_col, "position", "uuid", "pred_int_rate", "int_rate", "abs_error"
    )


def coverage(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute ID, row and pair counts and MSE by match status between predictions and actuals."""
    prediction_stats = F.col("pred_int_rate")
    actual_stats = F.col("int_rate")
    stats_by_id = summarize_per_id(predictions, "pred_int_rate").join(
        summarize_per_id(actuals.withColumnRenamed("member_id", "uuid"), "int_rate"),
        "uuid",
        "full",
    )
    status = (
        F.when(F.col("uuid").isNull(), "null_id")
        .when(actual_stats.isNull(), "no_actual")
        .when(prediction_stats.isNull(), "no_prediction")
        .when(
            (prediction_stats["rows"] == 1) & (actual_stats["rows"] == 1), "one_to_one"
        )
        .otherwise("multiplied")
    )
    return (
        stats_by_id.select("*", *pair_errors())
        .groupBy(status.alias("status"))
        .agg(
            F.count("uuid").alias("ids"),
            F.sum(F.zeroifnull(prediction_stats["rows"])).alias("prediction_rows"),
            F.sum(F.zeroifnull(actual_stats["rows"])).alias("actual_rows"),
            *weighted_mean_aggregates("mse"),
        )
    )
