"""Exact running totals over values, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.operators.joins import shuffle_join

# Each bucket spans about 0.4% of its values' magnitude. Roughly 35,000 buckets cover all decimals.
_BUCKETS_PER_LOG_UNIT = 256


def running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    amount_cols: Sequence[str],
    few_keys: bool = False,
) -> DataFrame:
    """Add `<amount>_upto`, the inclusive cumulative sum by `value_col`, and `<amount>_total`.

    `counts` should be pre-aggregated to distinct values, with no null keys or values. Each key's
    values are split into narrow buckets that are summed independently, so the window over the
    whole key sees only one row per bucket. Those rows are broadcast if there are no keys, or if
    the keys come from a short fixed list (`few_keys`).
    """
    bucketed = counts.withColumn("band", _band(F.col(value_col)))
    # This window holds one row per bucket, so it stays small even without partition keys.
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy(*keys, "band")
        .agg(*[F.sum(name).alias(name) for name in amount_cols])
        .select(
            *keys,
            "band",
            *[
                F.sum(name).over(preceding_window).alias(f"{name}_upto")
                for name in amount_cols
            ],
            *[
                F.sum(name).over(key_window).alias(f"{name}_total")
                for name in amount_cols
            ],
        )
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    cumulative_sums = {
        f"{name}_upto": F.coalesce(f"{name}_upto", F.lit(0))
        + F.sum(name).over(bucket_window)
        for name in amount_cols
    }
    if few_keys or not keys:
        joined = bucketed.join(F.broadcast(offsets), [*keys, "band"])
    else:
        joined = shuffle_join(bucketed, offsets, [*keys, "band"])
    return joined.withColumns(cumulative_sums).drop("band")


def value_at_rank(value_col: str, amount_col: str, rank: Column) -> Column:
    """Aggregate `running_totals` output to the value at a 1-based ascending rank."""
    return F.min(F.when(F.col(f"{amount_col}_upto") >= rank, F.col(value_col)))


def _band(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in `value`."""
    number = value.cast("double")
    bucket = F.signum(number) * F.ceil(F.log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT)
    # Make it non-nullable so joining on it does not push a copy of this expression into the scan.
    return F.coalesce(bucket.try_cast("int"), F.lit(0))
