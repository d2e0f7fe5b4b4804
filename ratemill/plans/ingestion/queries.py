"""Queries over the archive of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.jobs.ingest import (
    append_raw,
    ingest_files,
    load_or_quarantine,
    merge_deliveries,
    read_current_loans,
)
from ratemill.operators.records import header_differences
from ratemill.schemas import LOAN_VALUES
from ratemill.sources.archive import archived_path, restore_files
from ratemill.sources.datasets import DataFolder
from ratemill.sources.deliveries import RawLoanFiles
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import scratch_folder


def scan_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data records of all `.csv` files as raw strings, mapping columns by position."""
    output_cols = """
        id member_id loan_amnt term int_rate emp_title home_ownership loan_desc purpose
        debt_settlement_flag settlement_term
    """.split()
    raw_df = RawLoanFiles(spark, restore_deliveries(spark, data_dir)).rows()
    return with_archived_paths(raw_df.select("file_path", *output_cols))


def ingest_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the valid files and load them into a typed loan table with new random ids."""
    warehouse = Warehouse.scratch(spark, "ingest")
    table = "landing.loan"
    ingest_files(
        RawLoanFiles(spark, restore_deliveries(spark, data_dir)), warehouse, table
    )
    return warehouse.read(table).select("member_id", *LOAN_VALUES, "url", "loan_desc")


def append_raw_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the files to a raw table twice and report the total rows added per file."""
    warehouse = Warehouse.scratch(spark, "raw")
    raw_files = RawLoanFiles(spark, restore_deliveries(spark, data_dir))
    first_load, second_load = (
        append_raw(raw_files, warehouse, "landing.raw_loan") for _ in range(2)
    )
    return with_archived_paths(
        first_load.union(second_load)
        .groupBy("file_path", "data_records", "bad_records", "loaded")
        .agg(
            F.sum("rows_added").alias("rows_added"),
            F.max("table_rows").alias("table_rows"),
        )
    )


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records, quarantine invalid ones and return each record's outcome."""
    records = DataFolder(spark, data_dir, spread=True).csv_records()
    warehouse = Warehouse.scratch(spark, "quarantine")
    return load_or_quarantine(records, warehouse, "landing.loan", "landing.quarantine")


def upsert_deliveries_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries in daily batches, so a correction replaces its loan under the same id."""
    records = DataFolder(spark, data_dir, spread=True).csv_records()
    warehouse = Warehouse.scratch(spark, "upsert")
    table = "landing.loan"
    merge_deliveries(records, warehouse, table, "landing.without_id")
    output_cols = ("source_id", "file_path", "member_id", *LOAN_VALUES)
    return read_current_loans(warehouse, table).select(*output_cols)


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header mismatches that would break a positional load."""
    return header_differences(DataFolder(spark, data_dir).csv_records())


def restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived files to a new scratch directory and return its path."""
    output_dir = scratch_folder(spark, "deliveries")
    restore_files(DataFolder(spark, data_dir).csv_records(), output_dir)
    return output_dir


def with_archived_paths(df: DataFrame) -> DataFrame:
    """Map `file_path` back to the archive path for rows read from `restore_deliveries`."""
    return df.withColumn("file_path", archived_path(F.col("file_path")))
