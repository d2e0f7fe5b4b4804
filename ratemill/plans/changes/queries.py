"""Queries that apply the change feed of loan inserts, updates and deletes."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.jobs.backfill import backfill, days_between
from ratemill.jobs.changes import merge_changes, rescore_changes, store_predictions
from ratemill.jobs.erasure import erase_loans
from ratemill.jobs.runs import DatedRun
from ratemill.jobs.tables import DEFAULT_TABLES
from ratemill.operators.accuracy import coverage
from ratemill.operators.changes import (
    apply_changes,
    build_daily_snapshots,
    diff_snapshots,
    to_merge_target,
    build_version_history,
    get_latest_changes,
)
from ratemill.operators.joins import lookup_join
from ratemill.plans.scoring.queries import score_loans
from ratemill.sources.datasets import DataFolder
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import materialize

FEED_WEEK = datetime.date(2024, 3, 1), datetime.date(2024, 3, 7)


def merge_loan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed into the stored model inputs and rates and return the table."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "merge")
    table = "data_foundation.current_loan"
    warehouse.overwrite(to_merge_target(data.loans()), table)
    merge_changes(data.changes(), warehouse, table)
    return warehouse.read(table)


def rescore_changed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored predictions incrementally by rescoring only the changed loans."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "rescore")
    model = data.model()
    table = DEFAULT_TABLES.predictions
    store_predictions(data.loans(), model, warehouse, table)
    rescore_changes(data.changes(), model, warehouse, table)
    return warehouse.read(table)


def diff_input_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans the feed inserted, deleted or updated, with the changed columns."""
    data = DataFolder(spark, data_dir)
    latest_changes = materialize(get_latest_changes(data.changes()))
    # The two snapshots are identical for ids that are not in the change feed.
    before = lookup_join(
        data.loans(), latest_changes.select("member_id"), "member_id", "left_semi"
    )
    return diff_snapshots(before, latest_changes.filter("NOT is_deleted"))


def loan_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 loan history with validity periods, in place of daily snapshots."""
    warehouse = Warehouse.scratch(spark, "versions")
    table = "data_foundation.loan_version"
    warehouse.overwrite(
        build_version_history(DataFolder(spark, data_dir).changes()), table
    )
    return warehouse.read(table)


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a week of data summaries and model errors, using the loans as of each day."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "backfill")
    table = "model_monitoring.daily_metrics"
    backfill(data.loans(), data.changes(), data.model(), *FEED_WEEK, warehouse, table)
    return warehouse.read(table)


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loans dropped or duplicated in the error metric when they change after scoring."""
    data = DataFolder(spark, data_dir)
    latest_changes = materialize(get_latest_changes(data.changes()))
    updated_loans = apply_changes(to_merge_target(data.loans()), latest_changes)
    return coverage(score_loans(spark, data_dir), updated_loans)


def erase_deleted_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a week of snapshots, purge the deleted loans from them and report what was removed."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "erasure")
    snapshots = materialize(
        build_daily_snapshots(data.loans(), data.changes(), *FEED_WEEK)
    )
    for day in days_between(*FEED_WEEK):
        loans = snapshots.filter(
            (snapshots.first_day <= day) & (snapshots.last_day >= day)
        )
        DatedRun(warehouse, day).snapshot_inputs(loans)
        DatedRun(warehouse, day).snapshot_actuals(loans)
    labels = {DEFAULT_TABLES.inputs: "inputs", DEFAULT_TABLES.actuals: "actuals"}
    deleted = get_latest_changes(data.changes()).filter("is_deleted")
    return erase_loans(warehouse, list(labels), deleted).replace(
        labels, subset="table_name"
    )
