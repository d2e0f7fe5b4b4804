"""Queries that replay a stored log through a streaming job and return its final results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratemill.plans.ingestion.queries import with_archived_paths
from ratemill.plans.scoring.queries import score_loans
from ratemill.schemas import LOAN_VALUES
from ratemill.sources.datasets import DataFolder
from ratemill.streaming.bookings import BookedError
from ratemill.streaming.callers import CallerSessions, Retries
from ratemill.streaming.ingest import FileIngest
from ratemill.streaming.job import StreamJob
from ratemill.streaming.loans import CurrentPredictions, DailySummary
from ratemill.streaming.replay import replay_deliveries, replay_logs
from ratemill.streaming.requests import HourlyHealth, QuoteDrift, Replies
from ratemill.workspace import scratch_folder


def ingest_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder and ingest each delivered file exactly once as it lands."""
    job = FileIngest(spark, scratch_folder(spark, "file_ingest"))
    replay_deliveries(job.start, DataFolder(spark, data_dir).csv_records())
    output_columns = ("file_path", "member_id", *LOAN_VALUES, "url", "loan_desc")
    return with_archived_paths(job.results().select(*output_columns))


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as they arrive, with exactly-once output across restarts."""
    data = _open_data_folder(spark, data_dir)
    job = _create_replay_job(Replies, spark)
    replay_logs(partial(job.start, model=data.model()), data.requests())
    return job.results()


def score_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of current predictions from the loan change feed."""
    data = _open_data_folder(spark, data_dir)
    job = _create_replay_job(CurrentPredictions, spark)
    replay_logs(partial(job.start, model=data.model()), data.changes())
    return job.results()


def data_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily missing rates and averages, including late-arriving changes."""
    job = _create_replay_job(DailySummary, spark)
    replay_logs(job.start, _open_data_folder(spark, data_dir).changes())
    return job.results()


def request_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the prediction service's hourly traffic, failures, late logs and mean quoted rate."""
    data = _open_data_folder(spark, data_dir)
    job = _create_replay_job(HourlyHealth, spark)
    replay_logs(partial(job.start, model=data.model()), data.requests())
    return job.results()


def detect_retries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag retries of a caller's recent request so they are not counted as new demand."""
    job = _create_replay_job(Retries, spark)
    replay_logs(job.start, _open_data_folder(spark, data_dir).requests())
    return job.results()


def caller_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by caller and report each session's failures and quoted rate range."""
    data = _open_data_folder(spark, data_dir)
    job = _create_replay_job(CallerSessions, spark)
    replay_logs(partial(job.start, model=data.model()), data.requests())
    return job.results()


def booked_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily error between quoted rates and the rates booked within a week."""
    data = _open_data_folder(spark, data_dir)
    job = _create_replay_job(BookedError, spark)
    replay_logs(
        partial(job.start, model=data.model()), data.requests(), data.bookings()
    )
    return job.results()


def prediction_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of quoted rates from the stored loans' predictions over sliding windows."""
    data = _open_data_folder(spark, data_dir)
    job = _create_replay_job(QuoteDrift, spark, score_loans(spark, data_dir))
    replay_logs(partial(job.start, model=data.model()), data.requests())
    return job.results()


def _open_data_folder(spark: SparkSession, data_dir: str) -> DataFolder:
    return DataFolder(spark, data_dir, spread=True)


def _create_replay_job[Job: StreamJob](
    job_class: type[Job], spark: SparkSession, *args
) -> Job:
    """Create a replay job. Its state is temporary, so partitioning can follow the core count."""
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    num_partitions = int(num_partitions or spark.sparkContext.defaultParallelism)
    return job_class(
        spark, scratch_folder(spark, "stream"), *args, state_partitions=num_partitions
    )
