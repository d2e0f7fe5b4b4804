"""Queries that compare predicted with actual rates."""

import datetime
import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.functions.dates import utc_date
from ratemill.jobs.chain import run_chain
from ratemill.jobs.runs import DatedRun
from ratemill.jobs.tables import DEFAULT_TABLES, RunTables
from ratemill.models import resampling
from ratemill.operators import accuracy, pairs
from ratemill.operators.features import build_features
from ratemill.operators.frames import union_all
from ratemill.operators.joins import lookup_join
from ratemill.operators.summary import MEASURES
from ratemill.plans.scoring.queries import RUN_DATE, score_loans
from ratemill.sources.archive import restore_files
from ratemill.sources.datasets import LOAN_SOURCES, DataFolder
from ratemill.sources.files import SharedPath
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import scratch_folder

_SOURCE_NAMES = ("source_1", "source_2")


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to every actual rate for the same loan."""
    return pairs.prediction_pairs(*load_predictions_and_actuals(spark, data_dir))


def model_performance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor one date's predictions on the next two days and return the performance history."""
    predictions, loans = load_predictions_and_actuals(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "monitoring_run")
    warehouse.write_snapshot(predictions, DEFAULT_TABLES.predictions, RUN_DATE)
    for days_later in (1, 2):
        today = RUN_DATE + datetime.timedelta(days_later)
        DatedRun(warehouse, RUN_DATE, today).monitoring(loans)
    return warehouse.read(DEFAULT_TABLES.performance_history)


def files_to_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from source files to model error, stopping after scoring and resuming."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "chain")
    source_dirs = _restore_sources(data.csv_records())
    work_dir = scratch_folder(spark, "chain")
    run_pipeline = partial(
        run_chain, warehouse, source_dirs, data.model_file(), RUN_DATE, work_dir
    )
    for stop_after in ("score", None):
        run_pipeline(today=RUN_DATE, stop_after=stop_after)
    run = DatedRun(warehouse, RUN_DATE)
    return run.summaries().select(
        "run_date",
        *[
            _row_count(warehouse.read(f"{name}.loan")).alias(f"{name}_rows")
            for name in _SOURCE_NAMES
        ],
        _row_count(run.read(run.tables.predictions)).alias("predictions"),
        *MEASURES,
        run.errors().select("value").scalar().alias("mse"),
    )


def catch_up_missed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a date while a later run is incomplete and return each run's profile and error."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "catch_up")
    missed, current, next_day = (datetime.date(2024, 3, day) for day in (4, 7, 8))
    records = data.csv_records()
    model_file = data.model_file()
    work_dir = scratch_folder(spark, "runs")
    new_files = (
        records.filter(utc_date(F.col("landed_at")) > missed)
        .select("file_path")
        .distinct()
    )
    landed = {
        current: records,
        missed: lookup_join(records, new_files, "file_path", "left_anti"),
    }
    source_dirs = {run_date: _restore_sources(df) for run_date, df in landed.items()}

    def run_pipeline(run_date: datetime.date, **options) -> None:
        run_chain(
            warehouse, source_dirs[run_date], model_file, run_date, work_dir, **options
        )

    def build_report(run: DatedRun) -> DataFrame:
        profile = run.summaries().select(F.struct("running_date", *MEASURES)).scalar()
        return (
            run.errors()
            .withColumn("profile", profile)
            .select(
                F.lit(run.run_date).alias("run_date"),
                "predict",
                F.col("profile.running_date").alias("profiled_on"),
                F.col("running_date").alias("measured_on"),
                _row_count(run.read(run.tables.predictions)).alias("predictions"),
                *[f"profile.{name}" for name in MEASURES],
                F.col("value").alias("mse"),
            )
        )

    run_pipeline(current, today=current, stop_after="score")
    run_pipeline(missed, today=current)
    for run_date in source_dirs:
        run_pipeline(run_date, today=next_day)
    return union_all(
        build_report(DatedRun(warehouse, run_date)) for run_date in source_dirs
    )


def score_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and monitor each source as a separate portfolio for the same run date."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "portfolios")
    model_file = data.model_file()
    export_dir = scratch_folder(spark, "features")
    portfolios = {name: RunTables.of_portfolio(name) for name in LOAN_SOURCES}
    runs = {
        name: DatedRun(warehouse, RUN_DATE, tables=tables)
        for name, tables in portfolios.items()
    }
    for name, run in runs.items():
        run.scoring(data.source(name), model_file, f"{export_dir}/{name}")
    for name, run in runs.items():
        run.monitoring(data.source(name))

    def build_report(name: str) -> DataFrame:
        run, tables = runs[name], portfolios[name]
        snapshots = tables.inputs, tables.features, tables.predictions, tables.actuals
        aliases = "input_rows", "feature_rows", "prediction_rows", "actual_rows"
        return run.summaries().select(
            F.lit(name).alias("source_table"),
            F.lit(tables.summary_history.partition(".")[2]).alias("summary_table"),
            F.lit(tables.performance_history.partition(".")[2]).alias(
                "performance_table"
            ),
            *[
                _row_count(run.read(table)).alias(alias)
                for table, alias in zip(snapshots, aliases)
            ],
            *MEASURES,
            run.errors().select("value").scalar().alias("mse"),
        )

    return union_all(map(build_report, runs))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model error by grade, state and purpose, with all subtotals."""
    segment_cols = ("grade", "addr_state", "purpose")
    return accuracy.error_by_segments(
        *load_predictions_and_actuals(spark, data_dir), segment_cols
    )


def error_by_issue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and trailing 12-month error by loan vintage to track model decay."""
    return accuracy.error_by_month(*load_predictions_and_actuals(spark, data_dir))


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual rates by prediction decile."""
    return accuracy.calibration_deciles(*load_predictions_and_actuals(spark, data_dir))


def largest_errors_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten loans with the largest prediction error in each state."""
    return accuracy.largest_errors(
        *load_predictions_and_actuals(spark, data_dir), "addr_state", top=10
    )


def sampled_model_error(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Cheaply estimate the candidate's error from a random sample of prediction-actual pairs."""
    data = DataFolder(spark, data_dir)
    model_name = "candidate"
    loans = data.loans()
    model = data.model(model_name)
    estimate = resampling.estimate_error_from_sample(
        build_features(loans), loans, model, fraction, seed
    )
    return estimate.select(F.lit(model_name).alias("model_name"), "*")


def bootstrap_error_intervals(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Bootstrap confidence intervals for the live and candidate errors and their difference."""
    data = DataFolder(spark, data_dir)
    loans = data.loans()
    live = data.model()
    candidate = data.model("candidate")
    return resampling.error_intervals(
        build_features(loans), loans, live, candidate, seed=seed
    )


def load_predictions_and_actuals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the live model's predictions and the loans that hold the actual rates."""
    return score_loans(spark, data_dir), DataFolder(spark, data_dir).loans()


def _restore_sources(records: DataFrame) -> dict[str, str]:
    """Restore only the two sources' files and return the directory for each loan table."""
    spark = records.sparkSession
    base_dir = scratch_folder(records.sparkSession, "deliveries")
    source_filters = [
        F.col("file_path").startswith(f"{name}/") for name in _SOURCE_NAMES
    ]
    restore_files(records.filter(reduce(operator.or_, source_filters)), base_dir)
    for name in _SOURCE_NAMES:
        SharedPath(spark, f"{base_dir}/{name}").make_folder()
    return {f"{name}.loan": f"{base_dir}/{name}" for name in _SOURCE_NAMES}


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
