"""Directories of binary files that Spark tasks read and write directly.

Each task attempt writes to unique file names. A manifest, committed by Spark, lists the files from
successful attempts. Readers only use the manifest, so orphaned files from a lost executor are
never read, and nothing has to be renamed or deleted.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratemill.sources.files import SharedPath, task_file_system


@dataclass(frozen=True)
class FileSet:
    """A directory in shared storage; `location` is its fully qualified path."""

    location: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "FileSet":
        return cls(SharedPath(spark, path).qualified())

    @staticmethod
    def new_name(index: int) -> str:
        """Generate a file name that sorts by `index` and is unique across task attempts."""
        return f"{index:016x}-{uuid.uuid4().hex[:12]}"

    def create(self, name: str) -> pa.NativeFile:
        fs, root = task_file_system(self.location)
        fs.create_dir(root)
        return fs.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        fs, root = task_file_system(self.location)
        return fs.open_input_file(f"{root}/{name}")

    def commit(self, entries: DataFrame) -> DataFrame:
        """Run the job that writes the files and their manifest. Fails if already committed."""
        entries.write.parquet(f"{self.location}/manifest", mode="errorifexists")
        return self.manifest(entries.sparkSession)

    def manifest(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.location}/manifest")


def read_manifest_entries(
    entries: DataFrame,
    read_entry: Callable[[dict], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute manifest entries across the cluster and read each one with `read_entry`."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_entry(entry)

    # An explicit partition count stops AQE from coalescing these tiny rows into a single task.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return entries.repartition(num_partitions).mapInArrow(read_partition, schema)
