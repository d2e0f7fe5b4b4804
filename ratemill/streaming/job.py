"""Base classes for streaming jobs."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratemill.operators.frames import deduplicate_within_batches
from ratemill.streaming.neighbours import PartitionedEventStore
from ratemill.streaming.upsert_table import UpsertTable
from ratemill.workspace import changed_settings, default_settings

# State has one entry per loan or deduplication key, so it must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A streaming query that stores its checkpoint and results under one shared `folder`.

    Restarting a job with the same `folder` resumes from its checkpoint. Keyword arguments to
    `start`, such as `availableNow=True`, are passed to Spark's `trigger`.

    `state_partitions` defaults to the session's shuffle partition count and cannot be changed after
    the first start. Choose it based on the size the state is expected to reach.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *, state_partitions: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._state_partitions = state_partitions

    def _start(self, writer: DataStreamWriter, trigger: dict) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        partition_conf = {"spark.sql.shuffle.partitions": str(self._state_partitions)}
        # A query copies the session config at startup, so the overrides can be temporary.
        with (
            default_settings(self.spark, STATE_SETTINGS),
            changed_settings(
                self.spark, partition_conf if self._state_partitions else {}
            ),
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()


class TableJob(StreamJob):
    """A job that maintains a table with one row per `key`, updated after each micro-batch.

    Rows are processed regardless of event-time lateness. By default, deduplication state retains
    every ID, which is correct for any arrival order. If the log is known to be at most
    `log_disorder` (e.g. "2 days") out of `logged_at` order, a watermark evicts older IDs instead.

    Jobs that look up earlier rows store them in `buckets` partitions per day. Like
    `state_partitions`, this cannot be changed later.
    """

    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]]
    # Lookup key columns for stored rows, followed by the timestamp column.
    looked_up_by: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        log_disorder: str | None = None,
        buckets: int = 4,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, folder, state_partitions=state_partitions)
        self._log_disorder, self._buckets, lookup_cols = (
            log_disorder,
            buckets,
            self.looked_up_by,
        )
        event_store = (
            PartitionedEventStore(lookup_cols[:-1], lookup_cols[-1], buckets)
            if lookup_cols
            else None
        )
        self.table = UpsertTable(
            spark, f"{folder}/table", self.schema, self.key, event_store
        )

    def results(self) -> DataFrame:
        return self.table.read()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the table. Implementations must be idempotent."""
        self.table.upsert(batch_df, batch_id)

    def _once_each(self, log_df: DataFrame, id_col: str) -> DataFrame:
        """Deduplicate the log by `id_col`. Duplicates are exact copies, including `logged_at`."""
        log_df = deduplicate_within_batches(log_df, id_col)
        if self._log_disorder is None:
            return log_df.dropDuplicates([id_col])
        watermarked_df = log_df.withWatermark("logged_at", self._log_disorder)
        return watermarked_df.dropDuplicates([id_col, "logged_at"])

    def _absorb_all(
        self, stream_df: DataFrame, output_mode: str, trigger: dict
    ) -> StreamingQuery:
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(self.absorb)
        return self._start(writer, trigger)
