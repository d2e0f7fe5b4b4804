"""A keyed Parquet table that supports one upsert per streaming micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemill.operators.frames import union_all
from ratemill.sources.files import SharedPath, read_parquet_folders
from ratemill.streaming.neighbours import PartitionedEventStore


class UpsertTable:
    """Merge-on-read table: batches write only changed rows; reads take the latest row per key.

    Each batch writes its own directory, which becomes visible once Spark commits it. A batch
    replayed after a restart overwrites the same directory, so writes are idempotent. Every
    `full_every` batches a full snapshot is written, after which older directories are no longer
    read. Superseded directories created by this run are deleted one snapshot later.

    If `shelves` is given, it defines how each directory is partitioned. A row's partition must be
    determined by its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        shelves: PartitionedEventStore | None = None,
        full_every: int = 50,
    ):
        self._spark = spark
        self._folder = folder
        self._full_every = full_every
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = (
            f"{schema}, is_deleted boolean, batch_id bigint, shelf bigint"
        )
        self._key, self.shelves = list(key), shelves
        self._in_use: list[SharedPath] = []
        self._replaced: list[SharedPath] = []

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key. A row whose optional `is_deleted` is true deletes its key."""
        is_deleted = F.col("is_deleted") if "is_deleted" in df.columns else F.lit(False)
        version = F.lit(batch_id).cast("bigint")
        df = df.select(
            *self._columns, is_deleted.alias("is_deleted"), version.alias("batch_id")
        )
        write_type = "changes" if batch_id % self._full_every else "full"
        if write_type == "full" and (previous_paths := self._parts(before=batch_id)):
            df = self._latest(df.union(self._scan(previous_paths).drop("shelf")))
        writer = df.write
        if self.shelves:
            partitioned_df = df.withColumn("shelf", self.shelves.number()).hint(
                "rebalance", "shelf"
            )
            writer = partitioned_df.write.partitionBy("shelf")
        folder = SharedPath(self._spark, f"{self._folder}/{batch_id:012}-{write_type}")
        is_new = not folder.exists()
        writer.parquet(folder.location, mode="overwrite")
        if write_type == "full" and is_new:
            # This batch may be replayed, so retain its inputs until the next full snapshot.
            for stale_path in self._replaced:
                stale_path.remove()
            self._replaced, self._in_use = self._in_use, []
        if is_new:
            self._in_use.append(folder)

    def replace(self, old: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Upsert `new` and delete the keys that appear only in `old`."""
        tombstones = old.select(*self._key, F.lit(True).alias("is_deleted"))
        upserts = new.withColumn("is_deleted", F.lit(False))
        changes = upserts.unionByName(tombstones, allowMissingColumns=True)
        # For a key in both, `min` ignores the tombstone's nulls and picks `is_deleted` = false.
        aggs = [
            F.min(name).alias(name) for name in changes.columns if name not in self._key
        ]
        self.upsert(changes.groupBy(*self._key).agg(*aggs), batch_id)

    def read(
        self,
        before: int | None = None,
        restrict: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch `before`.

        `restrict` may filter on `shelf` and the key. It is applied before versions are merged.
        """
        paths = self._parts(before)
        versions = restrict(self._scan(paths)) if restrict else self._scan(paths)
        current = (
            self._latest(versions)
            if len(paths) > 1
            else versions.filter("NOT is_deleted")
        )
        return current.select(*self._columns)

    def _parts(self, before: int | None) -> list[str]:
        """List the committed batch directories, starting from the latest full snapshot."""
        paths = []
        for path in SharedPath(self._spark, self._folder).committed_folders():
            batch_id, write_type = path.rpartition("/")[2].split("-")
            if before is None or int(batch_id) < before:
                paths = [path] if write_type == "full" else [*paths, path]
        return paths

    def _scan(self, paths: list[str]) -> DataFrame:
        """Read and union batch directories. Each partitioned directory needs a separate scan."""
        scans = [[path] for path in paths] if self.shelves and paths else [paths]
        return union_all(
            read_parquet_folders(self._spark, s, self._stored_schema) for s in scans
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_columns = [name for name in versions.columns if name not in self._key]
        latest_values = [
            F.max_by(name, "batch_id").alias(name) for name in value_columns
        ]
        return versions.groupBy(*self._key).agg(*latest_values).filter("NOT is_deleted")
