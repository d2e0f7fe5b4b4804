"""Partition pruning for looking up the stored rows that a micro-batch can affect."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.dates import DAY, time_bucket
from ratemill.operators.joins import lookup_join


@dataclass(frozen=True)
class PartitionedEventStore:
    """Assigns stored rows a partition ID (`shelf`) by UTC day of `at` and hash bucket of `key`.

    A micro-batch reads only the partitions near its own rows. A late row therefore triggers a scan
    of older days in its own bucket only, without widening the range read for other keys.
    """

    key: tuple[str, ...]
    at: str
    buckets: int

    def number(self) -> Column:
        return time_bucket(F.col(self.at), DAY) * self.buckets + self._bucket()

    def near(
        self,
        batch_df: DataFrame,
        timestamp_col: str,
        before: int,
        after: int | None = None,
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a filter for stored rows that share a key with `batch_df` and are close in time.

        For each batch row, it keeps at least the rows with that key from `before` microseconds
        before `timestamp_col` to `after` microseconds after it (unbounded if `after` is None).
        """
        event_micros = F.unix_micros(timestamp_col)
        time_ranges_df = batch_df.groupBy(
            self._bucket(), time_bucket(F.col(timestamp_col), DAY)
        ).agg(F.min(event_micros) - before, F.max(event_micros) + (after or 0))
        partition_ids = {
            day * self.buckets + bucket
            for bucket, _, start_micros, end_micros in time_ranges_df.collect()
            for day in range(start_micros // DAY, end_micros // DAY + 1)
        }
        partition_col, partition_filter = F.col("shelf"), F.col("shelf").isin(
            sorted(partition_ids)
        )
        if after is None:
            min_id_by_bucket = {
                partition_id % self.buckets: partition_id
                for partition_id in sorted(partition_ids, reverse=True)
            }
            lower_bounds = F.lit(
                [min_id_by_bucket.get(bucket) for bucket in range(self.buckets)]
            )
            partition_filter = (
                partition_col
                >= lower_bounds.cast("array<bigint>")[
                    F.pmod(partition_col, self.buckets)
                ]
            )
        start_times_df = batch_df.groupBy(*self.key).agg(
            (F.min(event_micros) - before).alias("since")
        )

        def filter_stored_rows(stored_df: DataFrame) -> DataFrame:
            matched_df = lookup_join(
                stored_df.filter(partition_filter), start_times_df, list(self.key)
            )
            return matched_df.filter(F.unix_micros(self.at) >= F.col("since")).drop(
                "since"
            )

        return filter_stored_rows

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), self.buckets)
