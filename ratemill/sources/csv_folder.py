"""Read all CSV files in a folder in parallel blocks, without shuffling the records.

Spark's built-in reader cannot split a multiline CSV file across tasks, and it fails on records
with too many fields.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratemill.operators.joins import lookup_join
from ratemill.sources.csv_blocks import (
    BLOCK_SUMMARY_SCHEMA,
    SPLIT_SCHEMA,
    RecordParser,
    plan_splits,
)
from ratemill.sources.files import SharedPath
from ratemill.workspace import materialize

# Match `.csv` files recursively, which excludes marker and backup files. Spark also ignores
# names that start with `_` or `.`, such as files that are still being written.
CSV_FILE_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
# To allow parallel writes of a large file, `a.csv` may continue in `a.csv+000000001` and so on.
CONTINUATION_SUFFIX = "+{:09}"

_CONTINUATION_GLOB = "{,+" + "[0-9]" * 9 + "}"
_FILE_METADATA_SCHEMA = "path string, file_path string, landed_at timestamp"
_CSV_RECORD_SCHEMA = """
    file_path string, landed_at timestamp, record_no long, record_text string, is_header boolean,
    broken_quotes boolean
"""


@dataclass(frozen=True)
class CsvFolder:
    """Reader for the `.csv` files under `folder`, optionally restricted to those in `only`.

    The file listing is cached, so all reads see the same files. `block_bytes` limits the work per
    task and never affects results. See `ratemill.sources.csv_blocks` for the quoting rules.
    """

    spark: SparkSession
    folder: str
    only: tuple[str, ...] = ()
    separator: str = ","
    block_bytes: int = 16 << 20

    def files(self) -> DataFrame:
        """Return each file's relative `file_path` and size in `bytes`, without opening it."""
        return self._listing.groupBy("file_path").agg(F.sum("end").alias("bytes"))

    def records(self) -> DataFrame:
        """Return one row per record, with its raw text and 1-based position in its file.

        `is_header` marks the first non-empty record; `broken_quotes` flags malformed quoting.
        """
        parser = RecordParser(self.separator)

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, split in enumerate(batch.drop_columns("landed_at").to_pylist()):
                    yield from _read_split(parser, split, batch["landed_at"][i])

        return self._stretches.mapInArrow(read_splits, _CSV_RECORD_SCHEMA)

    def data_records(self) -> DataFrame:
        """Return all records except headers and empty lines."""
        return self.records().where(~F.col("is_header") & (F.col("record_text") != ""))

    @cached_property
    def _listing(self) -> DataFrame:
        # Escape glob metacharacters so the reader treats the paths literally.
        root, *selected_paths = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", p) for p in (self.folder, *self.only)
        )
        listing = (
            self.spark.read.format("binaryFile")
            .options(
                **CSV_FILE_OPTIONS | {"pathGlobFilter": f"*.csv{_CONTINUATION_GLOB}"}
            )
            .load([path + _CONTINUATION_GLOB for path in selected_paths] or root)
        )
        landed_at = F.col("modificationTime").alias("landed_at")
        size = F.col("length").alias("end")
        return materialize(listing.select("path", self._file_path(), landed_at, size))

    @cached_property
    def _stretches(self) -> DataFrame:
        """Record-aligned input splits, distributed across tasks. Single-block files need no scan."""
        is_multi_block = (F.col("end") > self.block_bytes) | ~F.col("path").endswith(
            ".csv"
        )
        total_bytes, multi_block_count = self._listing.agg(
            F.sum("end"), F.count_if(is_multi_block)
        ).first()
        zero = F.lit(0).cast("long")
        whole_file_split = {
            "start": zero,
            "earlier_records": zero,
            "has_header": F.lit(True),
        }
        splits = self._listing.withColumns(whole_file_split)
        if multi_block_count:
            paths = materialize(
                self._listing.where(is_multi_block).select("file_path").distinct()
            )
            block_splits = self._planned(
                lookup_join(self._listing, paths, "file_path", "left_semi")
            )
            splits = lookup_join(splits, paths, "file_path", "left_anti").unionByName(
                block_splits
            )
        parallelism = self.spark.sparkContext.defaultParallelism
        return splits.repartition(max(parallelism, (total_bytes or 0) // (64 << 20)))

    def _planned(self, files: DataFrame) -> DataFrame:
        parser = RecordParser(self.separator)
        summary_schema = StructType.fromDDL(
            f"{_FILE_METADATA_SCHEMA}, start long, end long, {BLOCK_SUMMARY_SCHEMA}"
        )
        split_schema = StructType.fromDDL(f"{_FILE_METADATA_SCHEMA}, {SPLIT_SCHEMA}")

        def summarize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.to_pylist()
                for row in rows:
                    row |= parser.outline(row["path"], row["start"], row["end"])
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(summary_schema))

        def build_splits(blocks: pa.Table) -> pa.Table:
            splits = list(plan_splits(blocks.to_pylist()))
            return pa.Table.from_pylist(splits, to_arrow_schema(split_schema))

        start_offsets = F.sequence(F.lit(0), F.col("end") - 1, F.lit(self.block_bytes))
        blocks = (
            files.where(F.col("end") > 0)
            .withColumn("start", F.explode(start_offsets))
            .withColumn("end", F.least(F.col("start") + self.block_bytes, "end"))
        )
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        summaries = blocks.repartition(num_partitions).mapInArrow(
            summarize_blocks, summary_schema
        )
        return materialize(
            summaries.groupBy("file_path").applyInArrow(build_splits, split_schema)
        )

    def _file_path(self) -> Column:
        root = SharedPath(self.spark, self.folder).absolute_path().rstrip("/")
        absolute_path = F.regexp_replace("path", r"^[^/]*(//[^/]*)?|\+[0-9]+\z", "")
        return F.substr(absolute_path, F.lit(len(root) + 2)).alias("file_path")


def _read_split(
    parser: RecordParser, split: dict, landed_at: pa.Scalar
) -> Iterator[pa.RecordBatch]:
    record_no, expect_header = split["earlier_records"] + 1, split["has_header"]
    for batch in batched(
        parser.records(split["path"], split["start"], split["end"]), 8192
    ):
        texts, malformed_flags = zip(*batch)
        header_index = next(
            (i for i, text in enumerate(texts) if text and expect_header), None
        )
        yield pa.record_batch(
            {
                "file_path": pa.repeat(split["file_path"], len(batch)),
                "landed_at": pa.repeat(landed_at, len(batch)),
                "record_no": range(record_no, record_no + len(batch)),
                "record_text": texts,
                "is_header": [i == header_index for i in range(len(batch))],
                "broken_quotes": malformed_flags,
            }
        )
        record_no, expect_header = (
            record_no + len(batch),
            expect_header and header_index is None,
        )
