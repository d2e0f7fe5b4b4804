"""Joins whose strategy does not depend on Spark's size estimates.

Spark estimates the size of a projection of a wide Parquet table from the fraction of columns
selected. This badly underestimates the loan id column and would broadcast millions of rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ratemill.operators.frames import with_optimizer_barrier
from ratemill.workspace import materialize

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 32 << 20


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two potentially large DataFrames, never broadcasting either side."""
    return left.join(right.hint("merge"), on, how)


def skew_safe_join(
    rows: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a per-key aggregate, letting adaptive query execution (AQE) split hot keys.

    AQE splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the join key, before or after
    the join, prevents that. An optimizer barrier on the key hides the partitioning from the
    planner.
    """
    join_key = on if isinstance(on, str) else on[0]

    def hide_partitioning(df: DataFrame) -> DataFrame:
        return with_optimizer_barrier(df, join_key, F.col(join_key))

    return hide_partitioning(shuffle_join(rows, hide_partitioning(aggregated), on, how))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a narrow lookup table that is often small and is cheap to count.

    Broadcasts `lookup` if it is within the row and byte limits, which avoids shuffling `rows`.
    """
    column_sizes = [
        (
            F.lit(8)
            if isinstance(field.dataType, NumericType)
            else _length_as_text(field.name)
        )
        for field in lookup.schema
    ]
    num_rows, num_bytes = lookup.agg(
        F.count("*"), F.zeroifnull(F.sum(sum(column_sizes)))
    ).first()
    if num_rows <= MAX_BROADCAST_ROWS and num_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), on, how)
    return skew_safe_join(rows, lookup, on, how)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, bucket_size: int = 512
) -> DataFrame:
    """Inner join narrow DataFrames on a many-to-many key, salting hot keys on both sides.

    AQE splits partitions by input bytes, so it misses small inputs that produce many output rows.
    Rows are counted per key, each hot key is split into salt buckets of about `bucket_size` rows,
    and every combination of a left and a right bucket (a tile) is joined independently.
    """
    # Checkpointing also fixes the row order, so a retried task assigns the same salts.
    left = materialize(left)
    right = materialize(right)
    keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    buckets = keys.groupBy(key).agg(
        F.ceil(F.count_if("is_left") / bucket_size).alias("lefts"),
        F.ceil(F.count_if(~F.col("is_left")) / bucket_size).alias("rights"),
    )
    hot_keys = materialize(
        buckets.filter(F.col(key).isNotNull() & F.expr("lefts * rights > 1"))
    )
    if hot_keys.isEmpty():
        return shuffle_join(left, right, key)
    salted_key = [key, "left", "right"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        hashed = df.withColumn(side, F.xxhash64(F.monotonically_increasing_id()))
        return (
            lookup_join(hashed, hot_keys, key, "left")
            .fillna(1, ["lefts", "rights"])
            .withColumn(side, F.pmod(side, f"{side}s"))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(f"{other_side}s") - 1))
            )
            .drop("lefts", "rights")
            .repartition(
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                *salted_key,
            )
        )

    joined = shuffle_join(
        add_salt(left, "left", "right"), add_salt(right, "right", "left"), salted_key
    )
    return joined.drop("left", "right")


def _length_as_text(column: str) -> Column:
    return F.zeroifnull(F.octet_length(F.col(column).cast("string")))
