"""Replay stored logs and deliveries through a streaming job in arrival order.

This produces the same results as if the job had been running continuously. The job is stopped and
restarted from its checkpoint during the replay, as it would be during a deployment.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemill.operators.joins import lookup_join
from ratemill.sources.archive import restore_files
from ratemill.sources.files import SharedPath
from ratemill.workspace import materialize, temporary_folder


def replay_logs(
    start_query: Callable[..., StreamingQuery], *log_dfs: DataFrame, batches: int = 3
) -> None:
    """Partition the logs by `logged_at` and stream them to `start_query`, one period at a time."""
    spark = log_dfs[0].sparkSession
    period = _assign_period(log_dfs[0], "logged_at", batches)
    with temporary_folder(spark, "replay") as root:
        (root / "watched").make_folder()
        streams = []
        for log_index, log_df in enumerate(log_dfs):
            writer = log_df.withColumn("period", period).write.partitionBy("period")
            writer.parquet(f"{root.location}/cut/{log_index}")
            reader = spark.readStream.schema(log_df.schema)
            streams.append(reader.parquet(f"{root.location}/watched/*/{log_index}"))

        for batch_indices in (range(batches - 1), [batches - 1]):
            query = start_query(*streams)
            try:
                for batch_index in batch_indices:
                    _publish_period(root, batch_index, len(log_dfs))
                    query.processAllAvailable()
            finally:
                query.stop()


def replay_deliveries(
    start_query: Callable[..., StreamingQuery], records_df: DataFrame, batches: int = 3
) -> None:
    """Restore archived files in `landed_at` order, running `start_query` after each batch."""
    files_df = materialize(
        records_df.groupBy("file_path").agg(F.max("landed_at").alias("complete_at"))
    )
    periods_df = files_df.select(
        "file_path", _assign_period(files_df, "complete_at", batches).alias("period")
    )
    with temporary_folder(records_df.sparkSession, "watched") as landing_dir:
        for batch_index in range(batches):
            batch_files_df = periods_df.filter(F.col("period") == batch_index)
            restore_files(
                lookup_join(records_df, batch_files_df, "file_path", "left_semi"),
                landing_dir.location,
            )
            start_query(landing_dir.location, availableNow=True).awaitTermination()


def _publish_period(root: SharedPath, period: int, log_count: int) -> None:
    """Publish one period's files to all log streams atomically with a single rename."""
    staging_dir = root / "gathered"
    staging_dir.make_folder()
    for log_index in range(log_count):
        partition_dir = root / f"cut/{log_index}/period={period}"
        if partition_dir.exists():
            partition_dir.rename(staging_dir / str(log_index))
    staging_dir.rename(root / f"watched/{period}")


def _assign_period(df: DataFrame, timestamp_col: str, period_count: int) -> Column:
    """Return a zero-based index for consecutive time ranges with roughly equal row counts."""
    micros = F.unix_micros(timestamp_col)
    quantiles = [i / period_count for i in range(period_count)]
    boundaries = df.agg(F.percentile_approx(micros, quantiles, 100)).first()[0] or []
    return sum(
        ((micros >= boundary).cast("int") for boundary in boundaries[1:]), F.lit(0)
    )
