"""Tests for loan file ingestion. All malformed records here are synthetic."""

import uuid

import pytest
from pyspark.sql import functions as F

from ratemill.jobs.ingest import (
    append_raw,
    compact_deliveries,
    ingest_files,
    load_or_quarantine,
    merge_deliveries,
    read_current_loans,
)
from ratemill.plans.ingestion.queries import (
    ingest_loan_files,
    upsert_deliveries_stable_ids,
)
from ratemill.plans.streams.queries import ingest_file_stream
from ratemill.schemas import LOAN_COLUMNS, LOAN_SCHEMA, RAW_SCHEMA, RECORD_SCHEMA
from ratemill.sources.deliveries import RawLoanFiles
from tests.helpers import (
    HEADER,
    assert_same_rows,
    at,
    run_reference_sql,
    csv_record,
    to_sorted_tuples,
    write_files,
)


def records_frame(spark, *files):
    """Build an archive DataFrame from (path, arrival day, data records) tuples."""
    rows = [
        (path, record_no, text, at(86400 * day))
        for path, day, records in files
        for record_no, text in enumerate([HEADER, *records], start=1)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.mark.parametrize(
    ("query", "stated_by", "uuid_version"),
    [
        (ingest_loan_files, "ingested_loans", 4),
        (ingest_file_stream, "ingested_loans", 4),
        (upsert_deliveries_stable_ids, "latest_deliveries", 8),
    ],
)
def test_loaded_rows_match_sql_and_have_unique_ids(
    spark, data_dir, query, stated_by, uuid_version
):
    loaded_df = query(spark, data_dir)
    actual = loaded_df.drop("member_id")
    assert_same_rows(
        actual, run_reference_sql(stated_by, data_dir, select=", ".join(actual.columns))
    )
    ids = {uuid.UUID(row.member_id) for row in loaded_df.collect()}
    assert len(ids) == loaded_df.count()
    assert {member_id.version for member_id in ids} == {uuid_version}


@pytest.mark.parametrize(
    ("strict", "ragged", "rows"), [(False, None, 3), (True, "record_width", 1)]
)
def test_validation_failure_rejects_entire_file(
    spark, warehouse, tmp_path, strict, ragged, rows
):
    files = {
        "good.csv": [HEADER, csv_record(int_rate=" ")],
        "ragged.csv": [HEADER, csv_record(), "1 loan"],
        "percent.csv": [HEADER, csv_record(), csv_record(int_rate="11.4%")],
        "wide.csv": [f"{HEADER},branch", csv_record()],
    }
    report = ingest_files(
        RawLoanFiles(spark, write_files(tmp_path, files)), warehouse, "n.t", strict
    )
    rejection_reasons = dict(zip(files, [None, ragged, "bad_int_rate", "header_width"]))
    assert dict(report.select("file_path", "refusal").collect()) == rejection_reasons
    assert warehouse.read("n.t").count() == rows


def test_csv_fields_map_to_correct_columns(spark, warehouse, tmp_path):
    values = {name: f" {index} " for index, name in enumerate(LOAN_COLUMNS)}
    raw_files = RawLoanFiles(
        spark, write_files(tmp_path, {"a.csv": [HEADER, csv_record(**values)]})
    )
    ingest_files(raw_files, warehouse, "n.typed")
    load_or_quarantine(raw_files.archive(), warehouse, "n.screened", "n.quarantine")
    for table in ("n.typed", "n.screened"):
        assert warehouse.read(table).schema == LOAN_SCHEMA
        assert [int(value) for value in warehouse.read(table).first()[1:]] == list(
            range(1, 144)
        )
    append_raw(raw_files, warehouse, "n.raw")
    assert warehouse.read("n.raw").schema == RAW_SCHEMA
    assert warehouse.read("n.raw").first() == ("1", *values.values())


def test_rerun_overwrites_target_and_quarantine_tables(spark, warehouse):
    invalid_record = csv_record(int_rate="n/a")
    records = records_frame(
        spark, ("a.csv", 0, [csv_record(), invalid_record, "", "the end"])
    )
    for _ in range(2):
        load_or_quarantine(records, warehouse, "n.t", "n.quarantine")
    assert warehouse.read("n.t").count() == 1
    assert to_sorted_tuples(warehouse.read("n.quarantine")) == [
        ("a.csv", 3, invalid_record, "bad_int_rate"),
        ("a.csv", 5, "the end", "too_few_fields"),
    ]


def test_merge_is_idempotent_and_order_independent(spark, warehouse):
    initial = ("z.csv", 0, [csv_record(id="1"), csv_record(id="2"), csv_record(id=" ")])
    correction = ("a.csv", 1, [csv_record(id=" 1", term=None, settlement_term="9")])
    merge_deliveries(
        records_frame(spark, initial, correction), warehouse, "n.once", "n.aside"
    )
    for file in (correction, initial, correction, initial):
        merge_deliveries(records_frame(spark, file), warehouse, "n.often", "n.aside")
    assert_same_rows(
        read_current_loans(warehouse, "n.often"),
        read_current_loans(warehouse, "n.once"),
    )
    compact_deliveries(warehouse, "n.once")
    assert_same_rows(warehouse.read("n.often"), warehouse.read("n.once"))
    merged_df = warehouse.read("n.once").select("source_id", "term", "settlement_term")
    assert to_sorted_tuples(merged_df) == [("1", None, "9"), ("2", "60 months", None)]
    assert warehouse.read("n.aside").count() == 1


def test_failed_merge_preserves_existing_rows(spark, warehouse):
    records = records_frame(spark, ("a.csv", 0, [csv_record()]))
    merge_deliveries(records, warehouse, "n.t", "n.aside")
    failing_df = records.withColumn("record_text", F.raise_error("boom").cast("string"))
    with pytest.raises(Exception, match="boom"):
        merge_deliveries(failing_df, warehouse, "n.t", "n.aside")
    assert warehouse.read("n.t").count() == 1


def test_merge_writes_only_changed_rows(spark, warehouse):
    initial = ("a.csv", 0, [csv_record(id=str(loan_id)) for loan_id in range(50)])
    merge_deliveries(records_frame(spark, initial), warehouse, "n.t", "n.aside")
    before = set(warehouse.read("n.t").inputFiles())
    correction = ("b.csv", 1, [csv_record(id="7", term="36 months")])
    merge_deliveries(records_frame(spark, correction), warehouse, "n.t", "n.aside")
    after = set(warehouse.read("n.t").inputFiles())
    assert before < after and spark.read.parquet(*after - before).count() == 1
    term_counts = dict(
        read_current_loans(warehouse, "n.t").groupBy("term").count().collect()
    )
    assert term_counts == {"60 months": 49, "36 months": 1}
