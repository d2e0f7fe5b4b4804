"""Model training and validation on examples, which are loan rows with their 16 features."""

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.functions.dates import month_start
from ratemill.models.ensemble import Ensemble
from ratemill.models.forest import (
    Forest,
    ForestSettings,
    fit_forest,
    aggregate_training_examples,
)
from ratemill.models.scoring import model_inputs, make_multi_model_predictor
from ratemill.operators.joins import lookup_join
from ratemill.operators.running import running_totals
from ratemill.schemas import FEATURES
from ratemill.workspace import run_concurrently, materialize

RATE_FOREST = ForestSettings()
# Binary labels are noisy, so use shallow trees with large leaves.
PROBABILITY_FOREST = ForestSettings(
    trees=32, max_depth=5, min_leaf_rows=40, features_per_split=6
)


def prepare_examples(examples_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Materialize `extra_cols` and the features, cast to float, for reuse across fits."""
    return materialize(
        examples_df.select(*extra_cols, *model_inputs(examples_df).values())
    )


def assign_fold(folds: int, seed: int = 0) -> Column:
    """Assign a zero-based fold by hashing `member_id`, or the features if the id is null."""
    member_id = F.col("member_id")
    id_hash = F.xxhash64(F.lit(seed), member_id)
    row_hash = F.xxhash64(F.lit(seed), *FEATURES)
    return F.pmod(
        F.when(member_id.isNull(), row_hash).otherwise(id_hash), F.lit(folds)
    ).cast("int")


def fit_fold_models(
    aggregated_df: DataFrame, settings: ForestSettings, folds: int
) -> list[Forest]:
    """Fit one forest per value of the `fold` column, holding that fold out of training."""

    def fit(fold: int) -> Forest:
        return fit_forest(aggregated_df.filter(F.col("fold") != fold), settings)

    return run_concurrently(aggregated_df.sparkSession, fit, range(folds))


def cross_validate(
    df: DataFrame,
    aggregated_df: DataFrame,
    folds: int,
    depths: Sequence[int],
    sizes: Sequence[int],
) -> DataFrame:
    """Compute the rate forest's cross-validated MSE for each `max_depth` and number of `trees`.

    The labelled examples `df` and their aggregates `aggregated_df` both need a `fold` column. A
    smaller forest is a truncation of a larger one, so one fit per fold covers the whole grid.
    """
    rate = F.col("int_rate").cast("double")
    max_settings = replace(RATE_FOREST, max_depth=max(depths), trees=max(sizes))
    forests = fit_fold_models(aggregated_df, max_settings, folds)

    inputs, grid_metrics = model_inputs(df), []
    for depth, size in itertools.product(depths, sizes):
        predict = make_multi_model_predictor(
            [forest.ensemble(size, depth) for forest in forests]
        )
        mse = F.avg(F.pow(rate - predict(F.col("fold"), inputs), 2))
        grid_metrics.append(F.struct(F.lit(depth), F.lit(size), mse))
    # The window partition is small: one row per hyperparameter combination.
    rank_window = Window.partitionBy("examples").orderBy("cv_mse", "max_depth", "trees")
    return (
        df.agg(
            F.array(*grid_metrics).alias("settings"),
            F.count("*").alias("examples"),
            F.var_pop(rate).alias("rate_variance"),
        )
        .select("*", F.inline("settings").alias("max_depth", "trees", "cv_mse"))
        .select("max_depth", "trees", "examples", "rate_variance", "cv_mse")
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
    )


def with_issue_year(examples_df: DataFrame) -> DataFrame:
    """Prepare examples with `issue_year`, dropping those without a rate or a valid issue month."""
    dated_df = examples_df.withColumn(
        "issue_year", F.year(month_start(F.col("issue_d")))
    )
    valid_df = dated_df.dropna(subset=["issue_year", "int_rate"])
    return prepare_examples(
        valid_df, "member_id", "issue_year", F.col("int_rate").cast("double")
    )


def predict_walk_forward(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Score the examples issued in each of `years` with a forest trained on all earlier years."""
    year = F.col("issue_year")
    agg_df = aggregate_training_examples(df, "int_rate", "issue_year")

    def fit(test_year: int) -> Ensemble:
        return fit_forest(agg_df.filter(year < test_year), RATE_FOREST).ensemble()

    predict = make_multi_model_predictor(run_concurrently(df.sparkSession, fit, years))
    predicted = predict(
        F.array_position(F.lit(list(years)), year) - 1, model_inputs(df)
    )
    return df.filter(year.isin(*years)).select(
        year.alias("test_year"),
        "member_id",
        "int_rate",
        predicted.alias("pred_int_rate"),
    )


def backtest_report(
    df: DataFrame, predictions: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compare the model's MAE per year with a baseline that predicts the mean training rate."""
    rate = F.col("int_rate")
    train_rates = {year: F.when(F.col("issue_year") < year, rate) for year in years}
    stats = [
        F.struct(F.lit(year), F.count(col), F.avg(col))
        for year, col in train_rates.items()
    ]
    train_stats_df = materialize(
        df.agg(F.array(*stats).alias("years")).select(
            F.inline("years").alias("test_year", "train_rows", "mean_rate")
        )
    )
    errors_df = (
        lookup_join(predictions, train_stats_df, "test_year")
        .groupBy("test_year")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs(rate - F.col("mean_rate"))).alias("baseline_mae"),
            F.avg(F.abs(rate - F.col("pred_int_rate"))).alias("model_mae"),
        )
    )
    return train_stats_df.join(errors_df, "test_year", "left").select(
        "test_year",
        "train_rows",
        F.zeroifnull("test_rows").alias("test_rows"),
        "baseline_mae",
        F.when(F.col("train_rows") > 0, F.col("model_mae")).alias("model_mae"),
    )


def area_under_curve(
    scored_df: DataFrame, probability_col: str, label: Column
) -> float | None:
    """Return the exact ROC AUC, counting ties as half, or None unless both classes are present."""
    counts_df = scored_df.groupBy(probability_col).agg(
        F.count_if(label).alias("yes"), F.count_if(~label).alias("no")
    )
    negative_cdf = F.try_divide(F.col("no_upto") - F.col("no") / 2, "no_total")
    ranked_df = running_totals(materialize(counts_df), [], probability_col, ["no"])
    return ranked_df.agg(
        F.try_divide(F.sum(F.col("yes") * negative_cdf), F.sum("yes"))
    ).first()[0]
