"""Sessionization: group events into bursts separated by an inactivity gap.

A window over all events of a key would sort a hot key in a single task. Instead, events are
bucketed by time, with the maximum gap as the bucket width. Events in the same bucket always belong
to the same burst, so they are pre-aggregated and the window's input size depends on the time range
rather than on event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_burst_start(
    intervals: DataFrame, key_cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Add `burst_start` to possibly overlapping intervals from `first_at` to `last_at`.

    Intervals with the same key stay in one burst until a gap exceeds `max_gap` microseconds.
    """
    window = Window.partitionBy(*key_cols).orderBy("first_at")
    max_prior_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.unix_micros("first_at") - F.unix_micros(max_prior_end) <= max_gap
    new_burst_start = F.when(~within_gap.eqNullSafe(True), F.col("first_at"))
    with_starts = intervals.withColumn("burst_start", new_burst_start)
    return with_starts.withColumn("burst_start", F.max("burst_start").over(window))
