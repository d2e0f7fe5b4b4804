"""Load delivered CSV files and archived records into loan tables."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from ratemill.errors import LoadError
from ratemill.functions.dates import utc_date
from ratemill.functions.ids import stable_uuid
from ratemill.functions.numbers import to_number
from ratemill.functions.text import strip_to_null
from ratemill.operators.joins import lookup_join, shuffle_join
from ratemill.operators.records import (
    LOADED,
    classify_records,
    clean_loans,
    parse_raw_columns,
)
from ratemill.schemas import NUMERIC
from ratemill.sources.csv_files import write_csv
from ratemill.sources.csv_folder import CsvFolder
from ratemill.sources.deliveries import RawLoanFiles
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import materialize, temporary_folder

# When deduplicating a loan's records, keep the one that sorts highest by these columns.
_PRECEDENCE_COLUMNS = ("landed_at", "file_path", "record_no")
_LOAD_ERROR_PREFIX = "load refused: "


def validate_and_clean_deliveries(
    deliveries: RawLoanFiles, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return cleaned rows from valid files and a report with each file's `refusal` reason.

    An entire file is rejected if its header does not have 145 fields, its quoting is malformed, or
    any non-empty rate is not numeric. Records with the wrong field count are padded or truncated;
    in `strict` mode, their file is rejected instead. Each row gets a random UUID and keeps its
    `file_path`.
    """
    rejection_reason = (
        F.when(~F.col("header_fits"), "header_width")
        .when(F.col("broken_quotes") > 0, "broken_quotes")
        .when(F.lit(strict) & (F.col("bad_records") > 0), "record_width")
        .when(F.col("bad_rates") > 0, "bad_int_rate")
    )
    report = deliveries.audit().withColumn("refusal", rejection_reason)
    valid_records = _exclude_rejected_files(
        deliveries.data_records(), report.dropna(subset="refusal")
    )
    return clean_loans(valid_records, F.uuid(), "file_path"), report


def ingest_files(
    deliveries: RawLoanFiles, warehouse: Warehouse, table: str, strict: bool = False
) -> DataFrame:
    """Overwrite a source's table with its validated, cleaned loans and return the file report.

    IDs are generated at write time, so downstream steps must read them from the table.
    """
    loans, report = validate_and_clean_deliveries(deliveries, strict)
    warehouse.overwrite(loans.drop("file_path"), table)
    return report


def append_raw(deliveries: RawLoanFiles, warehouse: Warehouse, table: str) -> DataFrame:
    """Append raw files as 145 string columns, rejecting any file with a field count mismatch.

    Returns one row per file with `rows_added` and `table_rows`, the row count after the append.
    """
    is_valid = F.col("bad_records") == 0
    report = materialize(
        deliveries.files()
        .join(deliveries.audit(), "file_path", "left")
        .fillna(0)
        .select("file_path", "data_records", "bad_records", is_valid.alias("loaded"))
    )
    valid_rows = _exclude_rejected_files(deliveries.rows(), report.filter(~is_valid))
    warehouse.append(valid_rows.drop("file_path", "fits"), table)
    return report.withColumns(
        {
            "rows_added": F.when(is_valid, F.col("data_records")).otherwise(0),
            "table_rows": F.lit(warehouse.read(table).count()).cast("bigint"),
        }
    )


def stage_and_load(
    loans: DataFrame, folder: str, warehouse: Warehouse, table: str
) -> None:
    """Stage the loans as CSV with trimmed values, overwriting `folder`, then load into `table`."""
    write_csv(loans, folder, overwrite=True, strip=True)
    warehouse.create(table, loans.schema)
    load_csv(folder, warehouse, table)


def load_csv(folder: str, warehouse: Warehouse, table: str) -> None:
    """Overwrite an existing table with the CSV files in `folder`, preserving its schema.

    Fields are mapped by position and empty fields become null. A wrong field count, malformed
    quoting or a value that cannot be cast fails the load and leaves the table unchanged.
    """
    schema = warehouse.read(table).schema
    column_names = [f"field_{i}" for i in range(len(schema))]
    files = CsvFolder(warehouse.spark, folder)
    records = parse_raw_columns(
        files.data_records(), "broken_quotes", names=column_names
    )
    field_count_check = _raise_if(
        ~F.col("fits"), f"a record lacks the {len(schema)} fields", True
    )
    is_valid = _raise_if(
        F.col("broken_quotes"), "a record has broken quoting", field_count_check
    )
    try:
        warehouse.overwrite(
            records.filter(is_valid).select(*map(_cast_or_fail, column_names, schema)),
            table,
        )
    except (PySparkException, Py4JJavaError) as exc:
        _, matched_prefix, reason = str(exc).partition(_LOAD_ERROR_PREFIX)
        if matched_prefix:
            raise LoadError(f"{folder}: {reason.partition(';')[0]}") from exc
        raise


def load_or_quarantine(
    records: DataFrame, warehouse: Warehouse, table: str, quarantine_table: str
) -> DataFrame:
    """Overwrite `table` with valid records and `quarantine_table` with the rest.

    Returns the outcome of each record.
    """
    classified = materialize(classify_records(records))
    is_valid = F.col("outcome") == LOADED
    warehouse.overwrite(clean_loans(classified.filter(is_valid), F.uuid()), table)
    quarantined = classified.filter(~is_valid).withColumnRenamed("outcome", "reason")
    warehouse.overwrite(
        quarantined.select("file_path", "record_no", "record_text", "reason"),
        quarantine_table,
    )
    return classified.select("file_path", "record_no", "field_count", "outcome")


def merge_deliveries(
    records: DataFrame, warehouse: Warehouse, table: str, unkeyed_table: str
) -> None:
    """Upsert valid records by `source_id`, in one batch per UTC landing date.

    `member_id` is derived from `source_id`, so it is stable across corrections and reloads. The
    table also stores each row's lineage, so dates can safely be replayed or merged out of order.
    Records without a `source_id` are appended to `unkeyed_table`.

    Each batch reads only the key columns of existing rows and appends new or newer records.
    Superseded rows remain until `compact_deliveries`, so read the table with `read_current_loans`.
    """
    spark = warehouse.spark
    valid_records = materialize(
        classify_records(records).filter(F.col("outcome") == LOADED)
    )
    unkeyed_records = valid_records.filter(F.col("source_id").isNull()).select(
        *records.columns
    )
    if warehouse.exists(unkeyed_table):
        unkeyed_records = unkeyed_records.subtract(warehouse.read(unkeyed_table))
    warehouse.append(unkeyed_records, unkeyed_table)

    latest_per_day = (
        valid_records.dropna(subset="source_id")
        .groupBy(utc_date(F.col("landed_at")).alias("day"), "source_id")
        .agg(F.max(F.struct(*_PRECEDENCE_COLUMNS, "record_text")).alias("winner"))
        .select("day", "source_id", "winner.*")
    )
    lineage_columns = ("source_id", *_PRECEDENCE_COLUMNS, "day")
    loans = clean_loans(
        latest_per_day, stable_uuid(F.col("source_id")), *lineage_columns
    )
    warehouse.create(table, loans.drop("day").schema)
    with temporary_folder(spark, "deliveries_by_day") as staging:
        loans.write.partitionBy("day").parquet(staging.location, mode="append")
        staged = spark.read.schema(loans.schema).parquet(staging.location)
        for (day,) in sorted(staged.select("day").distinct().collect()):
            incoming = staged.filter(F.col("day") == day).drop("day")
            warehouse.append(
                _filter_newer_records(incoming, warehouse.read(table)), table
            )


def read_current_loans(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the latest row per `source_id` from a table maintained by `merge_deliveries`.

    Superseded rows are identified from the key columns alone. As long as there are few of them,
    this avoids shuffling the wide rows.
    """
    loans = warehouse.read(table)
    max_precedence = F.when(F.count("*") > 1, F.max(_precedence_key())).alias("best")
    duplicate_keys = materialize(
        loans.groupBy("source_id").agg(max_precedence).dropna()
    )
    joined = lookup_join(loans, duplicate_keys, "source_id", "left")
    return joined.filter(
        F.col("best").isNull() | (_precedence_key() == F.col("best"))
    ).select(*loans.columns)


def compact_deliveries(warehouse: Warehouse, table: str) -> None:
    """Rewrite a merged table without superseded rows so it can be queried with plain SQL."""
    warehouse.overwrite(read_current_loans(warehouse, table), table)


def _filter_newer_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows that are newer than all existing rows with the same `source_id`."""
    existing_keys = existing.select("source_id", _precedence_key().alias("stored"))
    matched = shuffle_join(
        incoming.select("source_id", *_PRECEDENCE_COLUMNS), existing_keys, "source_id"
    )
    stale_ids = materialize(
        matched.filter(_precedence_key() <= F.col("stored")).select("source_id")
    )
    return lookup_join(incoming, stale_ids, "source_id", "left_anti")


def _precedence_key() -> Column:
    return F.struct(*_PRECEDENCE_COLUMNS)


def _exclude_rejected_files(df: DataFrame, rejected_files: DataFrame) -> DataFrame:
    return lookup_join(df, rejected_files.select("file_path"), "file_path", "left_anti")


def _cast_or_fail(name: str, field: StructField) -> Column:
    """Cast a string column to the type of `field`, failing if a non-blank value becomes null."""
    text = F.col(name)
    if field.dataType == StringType():
        return text.alias(field.name)
    value = (
        to_number(text) if field.dataType == NUMERIC else text.try_cast(field.dataType)
    )
    cast_failed = strip_to_null(text).isNotNull() & value.isNull()
    reason = f"a value of {field.name} is no {field.dataType.simpleString()}"
    return _raise_if(cast_failed, reason, value).alias(field.name)


def _raise_if(condition: Column, reason: str, value: Column | bool) -> Column:
    return F.when(condition, F.raise_error(f"{_LOAD_ERROR_PREFIX}{reason};")).otherwise(
        value
    )
