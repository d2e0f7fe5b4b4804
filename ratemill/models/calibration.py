"""Isotonic calibration and conformal prediction intervals for rate models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.credit import UNGRADED_POINTS
from ratemill.models.ensemble import Ensemble
from ratemill.models.forest import fit_forest, aggregate_training_examples
from ratemill.models.scoring import score
from ratemill.models.training import RATE_FOREST, assign_fold, prepare_examples
from ratemill.operators.accuracy import error_by_prediction, weighted_mean_aggregates
from ratemill.workspace import materialize

_CALIBRATION_FOLDS = 4


def fit_calibration(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return `pairs`, `mean_actual` and the isotonic `calibrated_rate` per predicted basis point.

    The regression is fit on one weighted row per basis point, so its input size depends on the
    range of the predictions rather than the number of loans.
    """
    bins_df = materialize(
        error_by_prediction(predictions, actuals)
        .groupBy(_basis_points().alias("basis_points"))
        .agg(*weighted_mean_aggregates("mean_actual"))
    )
    if bins_df.isEmpty():
        return bins_df.withColumn("calibrated_rate", F.col("mean_actual"))
    bins_df = bins_df.withColumn("at", F.col("basis_points").cast("double"))
    isotonic = IsotonicRegression(
        featuresCol="at",
        labelCol="mean_actual",
        weightCol="pairs",
        predictionCol="calibrated_rate",
    )
    return isotonic.fit(bins_df).transform(bins_df).drop("at")


def apply_calibration(predictions: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add `calibrated_rate` from a stored calibration, interpolating between its basis points."""
    curve = (
        calibration.select("basis_points", "calibrated_rate")
        .orderBy("basis_points")
        .toArrow()
    )
    if not curve.num_rows:
        return predictions.withColumn(
            "calibrated_rate", F.col("pred_int_rate").cast("double")
        )
    basis_points, rates = (column.to_numpy() for column in curve.columns)

    @F.arrow_udf("double")
    def calibrate(predicted: pa.Array) -> pa.Array:
        values = np.interp(
            predicted.to_numpy(zero_copy_only=False), basis_points, rates
        )
        return pa.array(values, mask=np.isnan(values))

    return predictions.withColumn("calibrated_rate", calibrate(_basis_points()))


@dataclass(frozen=True)
class IntervalModel:
    """A rate model with interval margins that achieve the target coverage on held-out data.

    Grade is the strongest predictor of the rate, so ungraded loans get a separate margin.
    """

    model: Ensemble
    graded_margin: float
    ungraded_margin: float

    def quote(self, features: DataFrame) -> DataFrame:
        """Add `pred_int_rate`, `rate_low` and `rate_high` to `features`."""
        rate = F.col("pred_int_rate").cast("double")
        margin = F.when(_is_graded(), self.graded_margin).otherwise(
            self.ungraded_margin
        )
        bounds = {"rate_low": rate - margin, "rate_high": rate + margin}
        return score(features, self.model).withColumns(bounds)


def fit_intervals(examples: DataFrame, coverage: float = 0.9) -> IntervalModel:
    """Fit split conformal intervals: train on 75% of the ids and calibrate on the rest.

    Each group's margin is shrunk toward the global margin, which has a prior weight of
    `1 / (1 - coverage)` rows. This stabilizes small groups and has little effect on large ones.
    """
    is_held_out = (assign_fold(_CALIBRATION_FOLDS) == 0).alias("held_out")
    labelled_df = prepare_examples(
        examples.dropna(subset="int_rate"), "int_rate", is_held_out
    )
    train_df = aggregate_training_examples(
        labelled_df.filter("NOT held_out"), "int_rate"
    )
    model = fit_forest(train_df, RATE_FOREST).ensemble()

    abs_error = F.abs(F.col("int_rate").cast("double") - F.col("pred_int_rate"))

    def estimate_margin(in_group: Column) -> Column:
        group_margin = F.zeroifnull(
            F.percentile_approx(F.when(in_group, abs_error), coverage)
        )
        global_margin = F.zeroifnull(F.percentile_approx(abs_error, coverage))
        expected_exceedances = F.count_if(in_group) * (1 - coverage)
        return (expected_exceedances * group_margin + global_margin) / (
            expected_exceedances + 1
        )

    scored_df = score(labelled_df.filter("held_out"), model)
    return IntervalModel(
        model,
        *scored_df.agg(
            estimate_margin(_is_graded()), estimate_margin(~_is_graded())
        ).first()
    )


def _basis_points() -> Column:
    return F.floor(F.col("pred_int_rate").cast("double") * 100)


def _is_graded() -> Column:
    return F.coalesce("cc_rating", F.lit(UNGRADED_POINTS)) != UNGRADED_POINTS
