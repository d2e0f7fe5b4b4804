"""Deduplicated WARC archives: each payload is stored once, and duplicates become revisit records.

Only headers are shuffled by digest. Revisit records are written from the headers alone, and
response records directly from the scan of the input pages.
"""

import datetime
import string
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratemill.llm.file_sets import FileSet, read_manifest_entries
from ratemill.llm.survivors import apply_dedup_decisions
from ratemill.llm.tasks import utf8_bytes
from ratemill.llm.warc_format import (
    BLANK_LINE,
    REVISIT_PROFILE,
    base32,
    decode_records,
    encode_record,
)
from ratemill.operators.joins import skew_safe_join
from ratemill.workspace import materialize

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_READ_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per page to `.warc.gz` files of about `archive_bytes`; return the manifest.

    Payloads of at least `min_payload_bytes` are deduplicated. The row with the smallest `page_id`
    (nulls last, ties broken by URL) becomes the response, and all others, including exact duplicate
    rows, become revisits. Null HTML is written as an empty payload, a null URL as `about:blank`,
    and a null id is omitted. Record ids and dates are regenerated on every run. Fails if the folder
    already has a manifest. URLs and payloads do not have to be valid UTF-8.
    """
    url = F.col("url").cast("string").cast("binary").alias("url")
    payloads_df = pages.select(
        F.col("page_id").cast("long"), url, utf8_bytes("html").alias("payload")
    )
    # SHA-1 has known collisions, so duplicates must also match on a second hash.
    fingerprint = F.struct(
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.length("payload").alias("size"),
        F.xxhash64("payload").alias("check"),
    ).alias("content")
    row_key = F.struct(
        "page_id", F.xxhash64("url", F.isnull("url"), "payload").alias("variant")
    )
    headers_df = materialize(
        payloads_df.where(F.length("payload") >= min_payload_bytes).select(
            row_key.alias("row_key"), "page_id", "url", fingerprint
        )
    ).withColumn("serial", F.monotonically_increasing_id())
    first_row = F.min(F.struct(F.isnull("page_id"), "page_id", "url", "serial"))
    originals_df = headers_df.groupBy("content").agg(first_row.alias("original"))
    decisions_df = materialize(
        skew_safe_join(headers_df, originals_df, "content").withColumn(
            "kept", F.col("serial") == F.col("original.serial")
        )
    )
    responses_df = apply_dedup_decisions(payloads_df, row_key, decisions_df).select(
        "page_id", "url", fingerprint, "payload"
    )
    revisits_df = decisions_df.where(~F.col("kept")).select(
        "page_id", "url", "content", F.col("original.url").alias("original_url")
    )
    files = FileSet.at(pages.sparkSession, folder)
    date = f"{datetime.datetime.now(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    writer = _WarcWriter(
        files, uuid.uuid4(), date, min_payload_bytes, archive_bytes, compression_level
    )
    records_df = responses_df.unionByName(revisits_df, allowMissingColumns=True)
    return files.commit(
        records_df.mapInArrow(writer.write, "name string, n_records long")
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from all archives, verifying their block digests.

    Returns `page_id`, `url`, `record_type`, `record_id`, `payload_digest`, and either the `payload`
    or, for a revisit, the `original_id` of the record that stores it.
    """
    files = FileSet.at(spark, folder)

    def read_archive(entry: dict) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        with files.open(entry["name"]) as stream:
            for fields, block in decode_records(stream):
                if fields["warc-type"] in ("response", "revisit"):
                    rows.append(_record_to_row(fields, block))
                    batch_bytes += len(block) + 1024
                if batch_bytes >= _READ_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return read_manifest_entries(
        files.manifest(spark), read_archive, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `inherited_cols` from its response, whose `page_id` becomes `refers_to`.

    These columns are null if the response is not in `records`. The input is scanned multiple times.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses_df = records.where(~is_revisit)
    originals_df = responses_df.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *inherited_cols,
    )
    revisits_df = records.where(is_revisit).drop(*inherited_cols)
    resolved_df = skew_safe_join(revisits_df, originals_df, "original_id", "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


@dataclass(frozen=True)
class _WarcWriter:
    files: FileSet
    run: uuid.UUID
    date: str
    min_payload_bytes: int
    archive_bytes: int
    level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_index, records in groupby(
            self._numbered(batches), key=lambda pair: pair[0]
        ):
            name = (
                self.files.new_name(TaskContext.get().partitionId() << 32 | part_index)
                + ".warc.gz"
            )
            with self.files.create(name) as stream:
                stream.write(self._info(name))
                for n_records, (_, record) in enumerate(records, start=1):
                    stream.write(record)
            yield pa.record_batch({"name": [name], "n_records": [n_records]})

    def _numbered(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, bytes]]:
        """Yield an (archive index, encoded record) pair for each row."""
        bytes_written = 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                for record in map(self._record, batch.slice(start, 256).to_pylist()):
                    yield bytes_written // self.archive_bytes, record
                    bytes_written += len(record)

    def _info(self, name: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": self.date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        block = b"software: ratemill\r\nformat: WARC File Format 1.1\r\n"
        return encode_record(fields, block, self.level)

    def _record(self, row: dict) -> bytes:
        fingerprint = row["content"]
        is_revisit = row["payload"] is None
        # Derive the original's id from its content so revisits can reference it without a lookup.
        original_id = uuid.uuid5(
            self.run, f"{fingerprint['sha1'].hex()} {fingerprint['check']}"
        )
        is_original = not is_revisit and fingerprint["size"] >= self.min_payload_bytes
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": f"<{(original_id if is_original else uuid.uuid4()).urn}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": _escape_target_uri(row["url"]),
            "WARC-Payload-Digest": f"sha1:{base32(fingerprint['sha1'])}",
            "Page-ID": row["page_id"],
            "Content-Type": "application/http;msgtype=response",
        }
        if is_revisit:
            fields["WARC-Profile"] = REVISIT_PROFILE
            fields["WARC-Refers-To"] = f"<{original_id.urn}>"
            fields["WARC-Refers-To-Target-URI"] = _escape_target_uri(
                row["original_url"]
            )
            fields["WARC-Refers-To-Date"] = self.date
        http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        block = http_header % fingerprint["size"] + BLANK_LINE + (row["payload"] or b"")
        return encode_record(fields, block, self.level)


def _escape_target_uri(url: bytes | None) -> str:
    """Percent-encode whitespace, control and non-ASCII bytes in the URL."""
    return quote(url or "about:blank", safe=string.punctuation)


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "original_id": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
        "payload": (
            block.partition(BLANK_LINE)[2]
            if fields["warc-type"] == "response"
            else None
        ),
    }
