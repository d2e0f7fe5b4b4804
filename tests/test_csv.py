"""Tests for reading and writing CSV files. All malformed records here are synthetic."""

import csv
import io
import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.errors import LoadError, TargetError
from ratemill.functions.csv_text import split_fields
from ratemill.jobs.ingest import ingest_files, load_csv, stage_and_load
from ratemill.jobs.scoring import read_feature_export, score_export
from ratemill.operators.features import build_features
from ratemill.plans.ingestion.queries import restore_deliveries, with_archived_paths
from ratemill.sources.archive import restore_files
from ratemill.sources.csv_blocks import RecordParser, plan_splits
from ratemill.sources.csv_files import infer_types, read_csv, read_export, write_csv
from ratemill.sources.datasets import DataFolder
from ratemill.sources.deliveries import RawLoanFiles
from ratemill.workspace import scratch_folder
from tests.helpers import (
    HEADER,
    SMALL_MODEL,
    assert_same_rows,
    csv_record,
    loans_frame,
    to_sorted_tuples,
    write_files,
)

TRICKY_TEXT = st.text('a ,"\\\n\r\t#\x00é\xa0\ufeff\uffff😀', max_size=6)


def reference_split_records(text):
    """Split CSV text into records by scanning one character at a time."""
    records, start, pos = [], 0, 0
    while pos < len(text):
        if text[pos] == '"' and (pos == 0 or text[pos - 1] in ",\n"):
            end = pos + 1
            while end < len(text) and (text[end] != '"' or text[end : end + 2] == '""'):
                end += 1 + (text[end] == '"')
            pos = end + 1 if end < len(text) else (text + "\n").index("\n", pos)
        elif text[pos] == "\n":
            records.append(text[start:pos])
            start = pos = pos + 1
        else:
            pos += 1
    return [
        record.removesuffix("\r")
        for record in records + [text[start:]] * (start < len(text))
    ]


@settings(max_examples=1500)
@given(st.text('a,,"""\n\n\ré', min_size=1, max_size=30), st.integers(1, 12))
def test_record_parsing_is_independent_of_block_size(
    tmp_path_factory, text, block_size
):
    file = tmp_path_factory.getbasetemp() / "blocks.csv"
    parser = RecordParser(",")
    file_size = file.write_bytes(text.encode())
    path = f"file:{file}"
    offsets = [*range(0, file_size, block_size), file_size]
    block_summaries = [
        {"path": path, "start": start, "end": end, **parser.outline(path, start, end)}
        for start, end in zip(offsets, offsets[1:])
    ]
    actual = [
        (split["earlier_records"] + index, record)
        for split in plan_splits(block_summaries)
        for index, (record, _) in enumerate(
            parser.records(path, split["start"], split["end"])
        )
    ]
    assert actual == list(enumerate(reference_split_records(text)))


@given(st.lists(st.lists(TRICKY_TEXT, min_size=2, max_size=5), min_size=60))
def test_split_fields_round_trips_quoted_values(spark, records):
    def to_csv_row(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return (buffer.getvalue()[:-2],)

    df = spark.createDataFrame(map(to_csv_row, records), "text string")
    assert [row[0] for row in df.select(split_fields(df.text)).collect()] == records


@pytest.mark.parametrize("width", [1, 3])
@given(st.lists(st.tuples(*[st.none() | TRICKY_TEXT] * 3), min_size=60))
def test_export_round_trip_is_lossless(spark, width, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string").select(
        *"abc"[:width]
    )
    export_dir = scratch_folder(spark, "export")
    write_csv(df, export_dir, overwrite=False)
    assert_same_rows(
        read_export(spark, export_dir, df.schema), [row[:width] for row in rows]
    )


@pytest.mark.parametrize("target", ["", "loans.csv"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    write_files(tmp_path, {"loans.csv": ["precious"]})
    with pytest.raises(TargetError, match="more than an earlier export"):
        write_csv(spark.range(1), str(tmp_path / target), overwrite=True)
    assert (tmp_path / "loans.csv").read_text() == "precious\n"


def test_read_csv_skips_non_csv_files_and_pads_or_truncates_records(spark, tmp_path):
    files = {"a.csv": ["x;y", " 1", "2;3;4"], "deep/er/b.csv": ["x;y", '"5;";""']}
    ignored_files = dict.fromkeys(
        ["a.csv.bak", "B.CSV", "notes.txt", "_SUCCESS"], ["x;y", "no;no"]
    )
    df = read_csv(spark, write_files(tmp_path, files | ignored_files), sep=";")
    assert df.dtypes == [("x", "string"), ("y", "string")]
    assert to_sorted_tuples(df) == [(" 1", None), ("2", "3"), ("5;", None)]


@pytest.mark.parametrize("piece_records", [7, 1000])
def test_restored_files_match_archive(spark, awkward_dir, tmp_path, piece_records):
    columns = "file_path", "record_no", "record_text"
    archive = DataFolder(spark, awkward_dir).csv_records()
    restore_files(archive, str(tmp_path), piece_records)
    records = with_archived_paths(
        RawLoanFiles(spark, str(tmp_path), block_bytes=997).records()
    )
    assert_same_rows(
        records.select(*columns), archive.filter("file_path LIKE '%.csv'")[columns]
    )

    assert len(list(tmp_path.glob("source_1/a/*"))) == math.ceil(63 / piece_records)
    largest_file = RawLoanFiles(
        spark, str(tmp_path), only=(f"{tmp_path}/source_1/a/loans.csv",)
    )
    assert largest_file.rows().count() == 61


def test_block_reads_match_whole_file_reads(spark, awkward_dir):
    folder = restore_deliveries(spark, awkward_dir)
    whole = RawLoanFiles(spark, folder)
    chunked = RawLoanFiles(spark, folder, block_bytes=997)
    assert_same_rows(chunked.rows(), whole.rows())
    assert_same_rows(chunked.audit(), whole.audit())


@pytest.mark.parametrize("block_bytes", [997, 10**9])
def test_reads_crlf_line_endings_and_values_spanning_blocks(
    spark, tmp_path, block_bytes
):
    multiline_text = 'line, "quoted"\n\n' * 400
    records = [
        HEADER,
        csv_record(loan_desc=multiline_text),
        csv_record(settlement_term="12"),
    ]
    folder = write_files(tmp_path, {"a.csv": [f"{record}\r" for record in records]})
    df = RawLoanFiles(spark, folder, block_bytes=block_bytes).rows()
    expected = [(multiline_text, None, True), (None, "12", True)]
    assert_same_rows(df.select("loan_desc", "settlement_term", "fits"), expected)


@pytest.mark.parametrize("block_bytes", [997, 10**9])
def test_ingest_handles_unescaped_quotes_and_wide_records(
    spark, warehouse, tmp_path, block_bytes
):
    def make_csv_lines(*titles):
        malformed = [csv_record(emp_title="?").replace("?", title) for title in titles]
        return [
            HEADER,
            csv_record(),
            *malformed,
            *[csv_record()] * (99 - len(malformed)),
        ]

    files = {
        "inches.csv": make_csv_lines('5" pipe fitter'),
        "unclosed.csv": make_csv_lines('"pipe fitter'),
        "swallowed.csv": make_csv_lines('"pipe', "clerk", '5" fitter'),
        "wide.csv": [HEADER, csv_record() + ",x" * 21_000],
    }
    raw_files = RawLoanFiles(
        spark, write_files(tmp_path, files), block_bytes=block_bytes
    )
    report = ingest_files(raw_files, warehouse, "n.t")
    assert to_sorted_tuples(
        report.select("file_path", "data_records", "bad_records", "refusal")
    ) == [
        ("inches.csv", 100, 0, None),
        ("swallowed.csv", 98, 1, "broken_quotes"),
        ("unclosed.csv", 100, 1, "broken_quotes"),
        ("wide.csv", 1, 1, None),
    ]
    title_counts = dict(warehouse.read("n.t").groupBy("emp_title").count().collect())
    assert title_counts == {None: 100, '5" pipe fitter': 1}


def test_stage_and_load_trims_values_and_overwrites_table(spark, warehouse, tmp_path):
    warehouse.overwrite(loans_frame(spark, {"member_id": "old"}), "n.t")
    padded = {
        "term": " 36 months\t",
        "purpose": "  ",
        "title": "",
        "loan_desc": '\xa0a,\n"b"\\',
    }
    cleaned = {"term": "36 months", "purpose": None, "loan_desc": padded["loan_desc"]}
    rate = {"int_rate": Decimal("0.000000001")}
    for _ in range(2):
        stage_and_load(
            loans_frame(spark, padded, rate), str(tmp_path / "stage"), warehouse, "n.t"
        )
    assert_same_rows(warehouse.read("n.t"), loans_frame(spark, cleaned, rate))


@pytest.mark.parametrize("record", ["b", "b,1,2", "b,13.5%", 'b,"1,000"', '"b,1'])
def test_malformed_record_fails_load_and_preserves_table(
    spark, warehouse, tmp_path, record
):
    warehouse.overwrite(
        spark.sql("SELECT 'old' AS id, CAST(1 AS DECIMAL(38,9)) AS rate"), "n.t"
    )
    with pytest.raises(LoadError):
        load_csv(
            write_files(tmp_path, {"a.csv": ["x,y", "a,2", record]}), warehouse, "n.t"
        )
    assert to_sorted_tuples(warehouse.read("n.t")) == [("old", 1)]


def test_feature_export_schema_is_independent_of_values(spark, warehouse, tmp_path):
    export_dir = str(tmp_path / "features")
    features = build_features(
        loans_frame(spark, {"member_id": "007", "annual_inc": None})
    )
    write_csv(features, export_dir, overwrite=False)
    loaded_df = read_feature_export(spark, export_dir)
    assert [dtype for _, dtype in loaded_df.dtypes] == ["string"] + ["double"] * 5 + [
        "bigint"
    ] * 11
    for _ in range(2):
        score_export(export_dir, SMALL_MODEL, warehouse, "n.t")
    scored_df = warehouse.read("n.t").select("uuid", "annual_inc", "pred_int_rate")
    assert to_sorted_tuples(scored_df) == [("007", None, 26.75)]


def test_types_are_inferred_from_all_values(spark, tmp_path):
    lines = ["a,b,term,d", *["1,2,3,"] * 50, "-4,2.5e1,n/a,"]
    dtypes = infer_types(read_csv(spark, write_files(tmp_path, {"a.csv": lines})))
    assert dtypes == {"a": "bigint", "b": "double", "term": "string", "d": "bigint"}
    with pytest.raises(LoadError, match="term"):
        read_feature_export(spark, str(tmp_path))
