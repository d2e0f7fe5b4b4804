"""WARC read and write tests using synthetic pages and deliberately corrupted archives."""

import gzip
import io

import pytest

from ratemill.errors import LayoutError
from ratemill.llm.warc import read_archives, resolve_revisits, write_archives
from ratemill.llm.warc_format import (
    REVISIT_PROFILE,
    decode_records,
    encode_record,
    sha1_label,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import pages, prose, with_clashing_columns

URL = "http://example.com/"


def round_trip_archive(spark, output_dir, rows, **options):
    write_archives(
        with_clashing_columns(pages(spark, rows)), str(output_dir), **options
    )
    return resolve_revisits(read_archives(spark, str(output_dir)))


def test_round_trip_preserves_all_pages_and_payloads(spark, tmp_path):
    long_text = prose(0, 300_000)
    fake_header_text = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"
    cases = [
        ((5, URL, long_text), "revisit", 2),
        ((2, URL, long_text), "response", None),
        ((2, URL, long_text), "revisit", 2),
        ((None, URL, long_text), "revisit", 2),
        ((2, "http://é/a b\r\nWARC-Type: fake", fake_header_text), "response", None),
        ((7, None, None), "response", None),
        ((8, "", ""), "revisit", 7),
        ((None, None, "only"), "response", None),
    ]
    records_df = round_trip_archive(
        spark, tmp_path, [page for page, _, _ in cases], archive_bytes=1
    )
    payloads = [(page[2] or "").encode() for page, _, _ in cases]
    expected = [
        (page[0], record_type, refers_to, payload, sha1_label(payload)[5:])
        for (page, record_type, refers_to), payload in zip(cases, payloads)
    ]
    columns = "page_id", "record_type", "refers_to", "payload", "payload_digest"
    assert_same_rows(records_df.select(*columns), expected)
    assert records_df.select("record_id").distinct().count() == len(cases)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [
        *[(1, URL, "tiny")] * 2,
        (2, URL, "tiny"),
        (3, URL, "large"),
        (4, URL, "large"),
    ]
    records_df = round_trip_archive(spark, tmp_path, rows, min_payload_bytes=5).select(
        "page_id", "refers_to"
    )
    assert_same_rows(records_df, [(1, None), (1, None), (2, None), (3, None), (4, 3)])


def test_duplicate_payload_is_stored_once_with_standard_headers(spark, tmp_path):
    round_trip_archive(
        spark, tmp_path, [(n, f"{URL}{n}", "<p>the same</p>") for n in range(300)]
    )
    content = b"".join(file.read_bytes() for file in tmp_path.glob("*.warc.gz"))
    assert gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert gzip.decompress(content).count(b"the same") == 1
    headers = [fields for fields, _ in decode_records(io.BytesIO(content))]
    (response,) = (fields for fields in headers if fields["warc-type"] == "response")
    references = [
        (
            fields["warc-refers-to"],
            fields["warc-refers-to-target-uri"],
            fields["warc-profile"],
        )
        for fields in headers
        if fields["warc-type"] == "revisit"
    ]
    assert (
        references == [(response["warc-record-id"], f"{URL}0", REVISIT_PROFILE)] * 299
    )


@pytest.mark.parametrize(
    "change", [(b"body", b"b0dy"), (b"dy\r\n\r\n", b""), (b"WARC/", b"")]
)
def test_corrupt_record_raises_layout_error(change):
    corrupt_record = gzip.decompress(
        encode_record({"WARC-Type": "resource"}, b"body", 1)
    ).replace(*change)
    with pytest.raises(LayoutError):
        list(decode_records(io.BytesIO(gzip.compress(corrupt_record))))


def test_preserves_bytes_of_non_utf8_urls_and_payloads(spark, tmp_path):
    latin1_bytes = "café".encode("latin-1")
    raw_df = spark.createDataFrame(
        [(1, latin1_bytes), (2, latin1_bytes)], "page_id long, raw binary"
    )
    write_archives(
        raw_df.selectExpr("page_id", "string(raw) url", "string(raw) html"),
        str(tmp_path),
    )
    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    expected = [("caf%E9", latin1_bytes, None), ("caf%E9", latin1_bytes, 1)]
    assert_same_rows(records_df.select("url", "payload", "refers_to"), expected)
