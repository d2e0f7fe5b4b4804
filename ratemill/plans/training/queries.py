"""Queries that train models on the stored loans."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratemill.jobs import training
from ratemill.jobs.retraining import run_retraining
from ratemill.models.calibration import fit_calibration
from ratemill.models.insight import build_leaf_table
from ratemill.models.linear import fit_ridge
from ratemill.models.refit import refit_leaves
from ratemill.operators.features import compute_row_features
from ratemill.plans.accuracy.queries import load_predictions_and_actuals
from ratemill.plans.changes.queries import FEED_WEEK
from ratemill.sources.datasets import DataFolder
from ratemill.sources.model_store import write_model
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import scratch_folder


def train_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a rate model on the first source, and return predictions for the second."""
    train_df, test_df = DataFolder(spark, data_dir).sources().values()
    return training.train_and_test(train_df, test_df, _new_model_path(spark))


def tune_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and ensemble size by cross-validation, and save the best model."""
    loans = DataFolder(spark, data_dir).loans()
    return training.tune_and_train(loans, (2, 4, 6), (10, 30), _new_model_path(spark))


def backtest_yearly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, retraining the rate model each year on earlier loans only."""
    loans = DataFolder(spark, data_dir).loans()
    warehouse = Warehouse.scratch(spark, "backtest")
    return training.backtest(
        loans, range(2020, 2025), warehouse, "backtest.predictions"
    )


def fit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of the rate as an interpretable baseline for the ensembles."""
    return fit_ridge(
        compute_row_features(DataFolder(spark, data_dir).loans(), "int_rate")
    )


def refresh_model_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the live model on current loans with fixed splits; return old and new leaf values."""
    data = DataFolder(spark, data_dir)
    model = data.model()
    refit = refit_leaves(compute_row_features(data.loans(), "int_rate"), model)
    write_model(spark, refit.model, _new_model_path(spark))
    leaves = build_leaf_table(model)
    leaf_changes = {
        "tree_no": leaves["tree_no"],
        "nodeid": leaves["nodeid"],
        "examples": refit.examples,
        "old_value": leaves["value"],
        "new_value": refit.values,
    }
    return spark.createDataFrame(pa.table(leaf_changes))


def recalibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isotonic (non-decreasing) calibration from predicted to actual rates."""
    warehouse = Warehouse.scratch(spark, "calibration")
    table = "feature_lib_ml.rate_correction"
    warehouse.overwrite(
        fit_calibration(*load_predictions_and_actuals(spark, data_dir)), table
    )
    return warehouse.read(table)


def predict_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for the rate of each loan in the second source."""
    return training.quote_intervals(*DataFolder(spark, data_dir).sources().values())


def predict_charge_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first source and predict each loan's charge-off probability in the second."""
    train_df, test_df = DataFolder(spark, data_dir).sources().values()
    return training.train_charge_off_model(train_df, test_df, _new_model_path(spark))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a week of daily checks, retraining and promotion, and return each day's decision."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "retraining")
    model_dir = scratch_folder(spark, "models")
    return run_retraining(
        data.loans(), data.changes(), data.model(), *FEED_WEEK, warehouse, model_dir
    )


def _new_model_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark, 'model')}/model.json"
