"""Validate and clean raw CSV records, given as rows of file path, record number and text."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.csv_text import is_invalid_number, split_fields
from ratemill.functions.numbers import to_number
from ratemill.functions.text import strip, strip_to_null
from ratemill.operators.frames import with_optimizer_barrier
from ratemill.operators.joins import lookup_join
from ratemill.schemas import LOAN_COLUMNS, RAW_COLUMNS, RAW_HEADER
from ratemill.workspace import materialize

LOADED = "loaded"


def filter_non_empty_records(records: DataFrame) -> DataFrame:
    """Return the non-empty records of `.csv` files. The first one in each file is its header."""
    return records.filter(
        F.col("file_path").endswith(".csv") & (F.col("record_text") != "")
    )


def data_records(records: DataFrame) -> DataFrame:
    """Return the non-empty records, excluding each file's header."""
    non_empty = filter_non_empty_records(records)
    headers = materialize(
        non_empty.groupBy("file_path").agg(F.min("record_no").alias("record_no"))
    )
    # Including the record number in the join key spreads a large file across all partitions.
    return lookup_join(non_empty, headers, ["file_path", "record_no"], "left_anti")


def classify_records(records: DataFrame) -> DataFrame:
    """Return each data record with its `source_id`, `field_count` and load `outcome`."""
    field_count = F.size("fields")
    outcome = (
        F.when(field_count < len(RAW_COLUMNS), "too_few_fields")
        .when(field_count > len(RAW_COLUMNS), "too_many_fields")
        .when(
            is_invalid_number(F.get("fields", RAW_COLUMNS.index("int_rate"))),
            "bad_int_rate",
        )
        .otherwise(LOADED)
    )
    return with_fields(data_records(records)).select(
        *records.columns,
        strip_to_null(F.get("fields", 0)).alias("source_id"),
        field_count.alias("field_count"),
        outcome.alias("outcome"),
    )


def with_fields(records: DataFrame, separator: str = ",") -> DataFrame:
    """Split `record_text` into a new `fields` array column."""
    return with_optimizer_barrier(
        records, "fields", split_fields(F.col("record_text"), separator)
    )


def parse_raw_columns(
    records: DataFrame,
    *keep_cols: str,
    names: Sequence[str] = RAW_COLUMNS,
    separator: str = ",",
) -> DataFrame:
    """Return `keep_cols`, the fields aliased to `names`, and `fits` (the field count matches)."""
    values = F.transform("fields", lambda field: F.when(field != "", field))
    parsed = with_fields(records, separator).select(*keep_cols, values.alias("values"))
    field_exprs = [
        f"get(values, {index}) AS {name}" for index, name in enumerate(names)
    ]
    return parsed.selectExpr(
        *keep_cols, *field_exprs, f"size(values) = {len(field_exprs)} AS fits"
    )


def clean_loans(records: DataFrame, member_id: Column, *keep_cols: str) -> DataFrame:
    """Pad or truncate records to the loan schema and append `keep_cols`.

    Replaces the source ids with `member_id`, trims values, converts empty strings to null and
    parses the rate as a number. The features depend on the trimming, because the term is parsed
    from its first two characters.
    """
    df = with_fields(records).select(
        F.transform("fields", strip_to_null).alias("values"), *keep_cols
    )
    rate = to_number(F.get("values", RAW_COLUMNS.index("int_rate")))
    derived_cols = {"member_id": member_id, "int_rate": rate}
    select_exprs = [
        (
            name
            if name in derived_cols
            else f"get(values, {RAW_COLUMNS.index(name)}) AS {name}"
        )
        for name in LOAN_COLUMNS
    ]
    return df.withColumns(derived_cols).selectExpr(*select_exprs, *keep_cols)


def header_differences(records: DataFrame) -> DataFrame:
    """Return one row per file and position where the header differs from the expected one."""
    file_headers = (
        filter_non_empty_records(records)
        .groupBy("file_path")
        .agg(
            F.min_by("record_text", "record_no").alias("header"),
            (F.count("*") - 1).alias("data_records"),
        )
    )
    found_names = F.transform(
        split_fields(F.col("header")),
        lambda name: F.translate(
            strip(name), string.ascii_uppercase, string.ascii_lowercase
        ),
    )
    expected_names = F.split(F.lit(",".join(RAW_HEADER)), ",")
    zipped = F.arrays_zip(
        expected_names.alias("expected_name"), found_names.alias("found_name")
    )
    expected = F.col("col.expected_name")
    found = F.col("col.found_name")
    mismatch_type = (
        F.when(found.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .when(F.array_contains(expected_names, found), "moved")
        .otherwise("renamed")
    )
    return (
        file_headers.select("file_path", "data_records", F.posexplode(zipped))
        .filter(~expected.eqNullSafe(found))
        .select(
            "file_path",
            (F.col("pos") + 1).alias("position"),
            expected,
            found,
            mismatch_type.alias("problem"),
            "data_records",
        )
    )
