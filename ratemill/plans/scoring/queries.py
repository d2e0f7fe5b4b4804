"""Queries that predict an interest rate for each stored loan."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.jobs.runs import DatedRun
from ratemill.jobs.scoring import score_export
from ratemill.jobs.tables import DEFAULT_TABLES
from ratemill.models.insight import predict_rates_by_term
from ratemill.models.scoring import score
from ratemill.operators.features import build_features
from ratemill.schemas import FEATURE_KEY, FEATURES, MODEL_INPUTS
from ratemill.sources.csv_files import write_csv
from ratemill.sources.datasets import DataFolder
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import scratch_folder

RUN_DATE = datetime.date(2024, 3, 1)
NEXT_DATE = datetime.date(2024, 3, 2)


def score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of the feature table with the live model."""
    data = DataFolder(spark, data_dir)
    return score(build_features(data.loans()), data.model()).select(
        *FEATURE_KEY, "pred_int_rate"
    )


def score_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the features to CSV, score them with the candidate model and save the predictions."""
    data = DataFolder(spark, data_dir)
    export_dir = scratch_folder(spark, "features")
    model = data.model("candidate")
    warehouse = Warehouse.scratch(spark, "export")
    write_csv(build_features(data.loans()), export_dir, overwrite=False)
    score_export(export_dir, model, warehouse, DEFAULT_TABLES.predictions)
    return warehouse.read(DEFAULT_TABLES.predictions)


def snapshot_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the inputs for two run dates, rerun the second on all loans and return both."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "snapshots")
    DatedRun(warehouse, RUN_DATE).snapshot_inputs(data.source("loan_1"))
    DatedRun(warehouse, NEXT_DATE).snapshot_inputs(data.source("loan_2"))
    DatedRun(warehouse, NEXT_DATE).snapshot_inputs(data.loans())
    return warehouse.read(DEFAULT_TABLES.inputs).select(
        "run_date", "member_id", *MODEL_INPUTS
    )


def model_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot, profile, featurize and score loans for one run date, and return the predictions."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "scoring_run")
    export_dir = scratch_folder(spark, "features")
    DatedRun(warehouse, RUN_DATE).scoring(data.loans(), data.model_file(), export_dir)
    predictions = warehouse.read(DEFAULT_TABLES.predictions)
    return predictions.select("run_date", "uuid", *FEATURES, "pred_int_rate")


def quote_both_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's debt-to-income ratio and predicted rate for 36- and 60-month terms."""
    data = DataFolder(spark, data_dir)
    quotes = predict_rates_by_term(
        build_features(data.loans()), data.model(), terms=(36, 60)
    )
    return quotes.select(*FEATURE_KEY, "ratio_36", "ratio_60", "rate_36", "rate_60")
