"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import json
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratemill.jobs.backfill import daily_metrics
from ratemill.operators.summary import summarize
from ratemill.plans.scoring.queries import score_loans
from ratemill.schemas import REQUEST_SCHEMA
from ratemill.sources.datasets import DataFolder
from ratemill.streaming.bookings import BookedError
from ratemill.streaming.callers import CallerSessions, Retries
from ratemill.streaming.ingest import FileIngest
from ratemill.streaming.job import STATE_SETTINGS
from ratemill.streaming.loans import CurrentPredictions, DailySummary
from ratemill.streaming.neighbours import PartitionedEventStore
from ratemill.streaming.replay import replay_logs
from ratemill.streaming.requests import HourlyHealth, QuoteDrift, Replies
from ratemill.streaming.upsert_table import UpsertTable
from tests.helpers import (
    HEADER,
    DEFAULT_FEATURES,
    SMALL_MODEL,
    assert_same_rows,
    at,
    run_reference_sql,
    changes_frame,
    csv_record,
    loans_frame,
    to_sorted_tuples,
    write_files,
)

JOBS = {
    "score_request_stream": (Replies, "requests model"),
    "score_change_stream": (CurrentPredictions, "changes model"),
    "data_summary_stream": (DailySummary, "changes"),
    "request_health_stream": (HourlyHealth, "requests model"),
    "detect_retries_stream": (Retries, "requests"),
    "caller_sessions_stream": (CallerSessions, "requests model"),
    "booked_error_stream": (BookedError, "requests bookings model"),
    "prediction_drift_stream": (QuoteDrift, "requests model"),
}


def remove_last_commit(job):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_arrival_and_batch_replay(
    spark, awkward_dir, live_model, tmp_path, name
):
    data, (job_cls, input_names) = DataFolder(spark, awkward_dir), JOBS[name]
    baseline_args = [score_loans(spark, awkward_dir)] if job_cls is QuoteDrift else []
    job = job_cls(spark, str(tmp_path / "job"), *baseline_args)
    logs = {log: getattr(data, log)() for log in input_names.split() if log != "model"}
    model_args = [live_model] if "model" in input_names else []

    for batch_id in range(4):
        streams = []
        for log, df in logs.items():
            batch = df.withColumn("lot", F.floor(F.rand(7) * 4)).filter(
                f"lot = {batch_id}"
            )
            batch.drop("lot").write.parquet(str(tmp_path / log), mode="append")
            streams.append(
                spark.readStream.schema(df.schema).parquet(str(tmp_path / log))
            )
        job.start(*streams, *model_args, availableNow=True).awaitTermination()
        if batch_id == 1:
            remove_last_commit(job)

    assert_same_rows(job.results(), run_reference_sql(name, awkward_dir))
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)


@pytest.mark.parametrize(
    "name",
    ["request_health_stream", "caller_sessions_stream", "prediction_drift_stream"],
)
def test_state_eviction_does_not_drop_late_rows(
    spark, awkward_dir, live_model, tmp_path, name
):
    job_cls, _ = JOBS[name]
    baseline_args = [score_loans(spark, awkward_dir)] if job_cls is QuoteDrift else []
    job = job_cls(spark, str(tmp_path), *baseline_args, log_disorder="1 minute")
    replay_logs(
        partial(job.start, model=live_model), DataFolder(spark, awkward_dir).requests()
    )
    assert_same_rows(job.results(), run_reference_sql(name, awkward_dir))


def test_ingested_ids_are_stable_across_batch_replay(spark, tmp_path):
    job = FileIngest(spark, str(tmp_path / "job"))
    source_dir = tmp_path / "watched"
    # Synthetic input files, one with a deliberately invalid interest rate.
    valid_csv = [HEADER, csv_record()]
    invalid_csv = [HEADER, csv_record(int_rate="9%")]
    write_files(source_dir, {"a [1] 5%.csv": valid_csv, "bad.csv": invalid_csv})
    job.start(str(source_dir), availableNow=True).awaitTermination()
    initial_rows = to_sorted_tuples(job.results())

    remove_last_commit(job)
    job.start(
        write_files(source_dir, {"later/b.csv": valid_csv}), availableNow=True
    ).awaitTermination()
    assert (
        to_sorted_tuples(job.results().filter("file_path = 'a [1] 5%.csv'"))
        == initial_rows
    )
    assert job.results().count() == 2
    rejected = job.report().dropna(subset="refusal").select("file_path", "refusal")
    assert to_sorted_tuples(rejected) == [("bad.csv", "bad_int_rate")]


def test_upserts_deletes_and_full_rewrites(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "k int, v string", ["k"], full_every=3)
    assert table.read().isEmpty()
    batches = [
        [(1, "a", False), (2, "b", False), (9, None, True)],
        [(1, None, False), (3, "c", False)],
        [(2, None, True)],
        [(3, None, True), (4, "d", False)],
        [(2, "again", False)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(
            spark.createDataFrame(rows, "k int, v string, is_deleted boolean"), batch_id
        )
    assert to_sorted_tuples(table.read(before=3)) == [(1, None), (3, "c")]
    assert to_sorted_tuples(table.read()) == [(1, None), (2, "again"), (4, "d")]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def run_once(job, df, source_dir, *job_args):
    """Append `df` to the source, process all available data and return the last query progress."""
    df.coalesce(1).write.parquet(str(source_dir), mode="append")
    stream = df.sparkSession.readStream.schema(df.schema).parquet(str(source_dir))
    query = job.start(stream, *job_args, availableNow=True)
    query.awaitTermination()
    return query.lastProgress


def test_late_row_scans_old_partitions_only_in_its_bucket(spark, tmp_path):
    event_store = PartitionedEventStore(("k",), "at", buckets=8)
    table = UpsertTable(
        spark, str(tmp_path), "k long, at timestamp", ["k", "at"], event_store
    )
    existing_rows = [(key, at(86400 * day)) for key in range(100) for day in range(10)]
    table.upsert(spark.createDataFrame(existing_rows, ["k", "at"]), 0)
    incoming_rows = [
        (0, at(86400 * 2)),
        *[(key, at(86400 * 9)) for key in range(1, 100)],
    ]
    partition_filter = event_store.near(
        spark.createDataFrame(incoming_rows, ["k", "at"]), "at", before=0
    )

    late_row_bucket = spark.range(1).select(F.pmod(F.xxhash64("id"), 8)).first()[0]
    partition_dirs = sorted(tmp_path.glob("*/shelf=*"))
    for partition_dir in partition_dirs[:-8]:
        if int(partition_dir.name.removeprefix("shelf=")) % 8 != late_row_bucket:
            for file in partition_dir.glob("*.parquet"):
                file.write_text(
                    "made unreadable, so that opening it would fail the test"
                )
    assert len(table.read(restrict=partition_filter).collect()) == 8 + 99


def test_drift_is_recomputed_only_for_affected_windows(spark, tmp_path):
    job = QuoteDrift(
        spark, str(tmp_path / "job"), spark.sql("SELECT 26.75 AS pred_int_rate")
    )
    body = json.dumps(DEFAULT_FEATURES)
    for batch in ([(day, day) for day in range(10)], [(10, 3)]):
        rows = [
            (request_id, 1, body, at(86400 * day), at(0)) for request_id, day in batch
        ]
        run_once(
            job,
            spark.createDataFrame(rows, REQUEST_SCHEMA),
            tmp_path / "log",
            SMALL_MODEL,
        )
    assert spark.read.parquet(f"{job.folder}/table/*1-changes").count() == 4
    assert dict(job.results().groupBy("requests").count().collect()) == {1: 36, 2: 4}


def test_summary_evicts_expired_ids_and_uses_configured_state_partitions(
    spark, tmp_path
):
    job = DailySummary(
        spark, str(tmp_path / "job"), log_disorder="1 hour", state_partitions=3
    )
    changes = changes_frame(
        spark, *[{"logged_at": at(86400 * day)} for day in range(5)]
    )
    state_operators = run_once(job, changes, tmp_path / "log").stateOperators
    assert {op.numShufflePartitions for op in state_operators} == {3}
    assert sum(op.numRowsRemoved for op in state_operators) == 4
    assert job.results().first().changes == 5
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_mean_of_large_incomes_keeps_precision_in_batch_stream_and_backfill(
    spark, tmp_path
):
    incomes = [
        {"member_id": text, "annual_inc": text} for text in ("6e28", "6e28 ", "20000")
    ]
    loans = loans_frame(spark, *incomes)
    changes = changes_frame(spark, *incomes)
    job = DailySummary(spark, str(tmp_path / "job"))
    run_once(job, changes, tmp_path / "log")
    backfilled = daily_metrics(loans, changes, SMALL_MODEL, at(0).date(), at(0).date())
    for summary in (summarize(loans), job.results(), backfilled):
        assert summary.first().annual_inc_average == Decimal(
            f"{4 * 10**28 + 6666}.666666667"
        )


def test_cleanup_removes_only_stale_directories_from_current_run(spark, tmp_path):
    for batch_ids in (range(1), range(1, 7)):
        table = UpsertTable(spark, str(tmp_path), "id long", ["id"], full_every=2)
        for batch_id in batch_ids:
            table.upsert(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(int(batch_dir.name[:12]) for batch_dir in tmp_path.iterdir()) == [
        0,
        4,
        5,
        6,
    ]
    assert (table.read(before=6).count(), table.read().count()) == (6, 7)
