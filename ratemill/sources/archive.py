"""Restore delivered files from an archive that stores one row per record."""

import itertools
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.sources.csv_folder import CONTINUATION_SUFFIX
from ratemill.sources.files import SharedPath, task_file_system


def restore_files(
    records: DataFrame, folder: str, records_per_part: int = 50_000
) -> None:
    """Write each `file_path` under `folder`, with its records in order and newline-terminated.

    Files with more than `records_per_part` records are split into numbered parts, which are written
    in parallel and read by `CsvFolder` as one file. Each part is written to a temporary path and
    renamed when complete, so task retries are idempotent.
    """
    target = SharedPath(records.sparkSession, folder)
    target.make_folder()
    target_uri = target.qualified()

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = task_file_system(target_uri)
        for part_key, chunks in itertools.groupby(
            _iter_file_chunks(batches), key=lambda x: x[0]
        ):
            part_no, _, file_path = part_key.partition(" ")
            suffix = CONTINUATION_SUFFIX.format(int(part_no)) if part_no != "0" else ""
            final_path = f"{root}/{_escape_path(file_path)}{suffix}"
            temp_path = f"{posixpath.dirname(final_path)}/.{uuid.uuid4().hex}"
            fs.create_dir(posixpath.dirname(final_path))
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, content in chunks:
                    stream.write(content)
            fs.move(temp_path, final_path)
            yield pa.record_batch({"file_path": [file_path]})

    part_no = F.greatest(F.floor((F.col("record_no") - 1) / records_per_part), F.lit(0))
    line = F.concat("record_text", F.lit("\n")).cast("binary").alias("line")
    (
        records.select(
            F.concat_ws(" ", part_no, "file_path").alias("piece"), "record_no", line
        )
        .repartition("piece")
        .sortWithinPartitions("piece", "record_no")
        .drop("record_no")
        .mapInArrow(write_parts, "file_path string")
        .write.save(format="noop", mode="append")
    )


def archived_path(restored_path: Column) -> Column:
    """Decode a restored file's relative path back to its `file_path` in the archive."""
    return F.url_decode(F.replace(restored_path, F.lit("+")))


def _escape_path(file_path: str) -> str:
    """Escape an untrusted path to prevent path traversal and hidden file names."""
    segments = [quote(name, safe=" ") for name in file_path.split("/")]
    return "/".join(
        f"+{name}" if name[:1] in ("", "_", ".") else name for name in segments
    )


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield `(part_key, content)` for each batch's consecutive lines from the same part."""
    for batch in batches:
        part_keys, lines = batch.columns
        runs = pc.run_end_encode(part_keys)
        run_ends = runs.run_ends.to_pylist()
        for part_key, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield part_key, b"".join(lines[start:end].to_pylist())
