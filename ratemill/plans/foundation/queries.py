"""Queries that consolidate the loans from both sources."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ratemill.errors import TargetError
from ratemill.jobs.foundation import consolidate, consolidate_and_deduplicate
from ratemill.jobs.sql_runner import run_sql
from ratemill.jobs.tables import DEFAULT_TABLES
from ratemill.operators.duplicates import audit_duplicates, link_duplicate_loans
from ratemill.schemas import LOAN_SCHEMA, LOAN_VALUES
from ratemill.sources.csv_files import read_export
from ratemill.sources.datasets import LOAN_SOURCES, DataFolder
from ratemill.sources.warehouse import Warehouse, WriteMode
from ratemill.workspace import scratch_folder

log = logging.getLogger(__name__)

FOUNDATION = DEFAULT_TABLES.foundation


def build_foundation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both sources into one 144-column table, keeping duplicates."""
    warehouse = Warehouse.scratch(spark, "foundation")
    sources = DataFolder(spark, data_dir).attach_sources(warehouse)
    consolidate(warehouse, sources, FOUNDATION, WriteMode.OVERWRITE)
    return warehouse.read(FOUNDATION)


def union_into_empty_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty foundation table; a second load is rejected because the table has rows."""
    warehouse = Warehouse.scratch(spark, "fill_once")
    sources = DataFolder(spark, data_dir).attach_sources(warehouse)
    warehouse.create(FOUNDATION, LOAN_SCHEMA)
    consolidate(warehouse, sources, FOUNDATION, WriteMode.IF_EMPTY)
    try:
        consolidate(warehouse, sources, FOUNDATION, WriteMode.IF_EMPTY)
    except TargetError as exc:
        log.info("%s", exc)
    return warehouse.read(FOUNDATION).select("member_id", *LOAN_VALUES, "issue_d")


def run_sql_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, overwrite and append to a table from SQL queries, then read back its CSV export."""
    warehouse = Warehouse.scratch(spark, "sql")
    target = "reports.descriptions"
    first, second = map(
        warehouse.qualified, DataFolder(spark, data_dir).attach_sources(warehouse)
    )
    select_prefix = "SELECT member_id, int_rate, emp_title, loan_desc FROM"
    export_dir = scratch_folder(spark, "export")
    run_sql(warehouse, f"SELECT member_id FROM {second}", target, WriteMode.APPEND)
    run_sql(warehouse, f"{select_prefix} {first}", target, WriteMode.OVERWRITE)
    run_sql(
        warehouse,
        f"{select_prefix} {second}",
        target,
        WriteMode.APPEND,
        export_to=export_dir,
    )
    return read_export(spark, export_dir, warehouse.read(target).schema)


def audit_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids and the columns where their rows conflict."""
    return audit_duplicates(DataFolder(spark, data_dir).loans(), LOAN_SOURCES)


def consolidate_one_row_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the most complete row per id, so overlaps do not inflate counts or errors."""
    warehouse = Warehouse.scratch(spark, "unique")
    loans = DataFolder(spark, data_dir).loans()
    consolidate_and_deduplicate(
        loans, warehouse, FOUNDATION, f"{FOUNDATION}_without_id"
    )
    output_cols = ("member_id", *LOAN_VALUES, "loan_status", "source", "copies")
    return warehouse.read(FOUNDATION).select(*output_cols)


def link_reloaded_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the random ids assigned to the same loan across repeated loads."""
    return link_duplicate_loans(DataFolder(spark, data_dir).loans())
