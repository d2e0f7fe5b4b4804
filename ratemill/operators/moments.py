"""Single-pass means, sums of squares and co-moments for all pairs of numeric columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.numbers import weighted_mean
from ratemill.models.routing import feature_matrix
from ratemill.workspace import materialize

_PART_SCHEMA = """
    a bigint, b bigint, rows bigint, products double,
    mean_a double, squares_a double, min_a double, max_a double,
    mean_b double, squares_b double, min_b double, max_b double
"""


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments per pair of column indices `a` <= `b`, over rows where both are non-null.

    `squares_*` and `products` are the sums of squares and cross products of deviations from
    `mean_*`. `varies` is an exact check that neither column is constant. Each batch is mean-centred
    before multiplying, to avoid losing precision on large values with low variance.
    """
    numeric_df = df.select(*[F.col(name).cast("double") for name in columns])
    partials = materialize(numeric_df.mapInArrow(_partition_moments, _PART_SCHEMA))
    count = F.col("rows")
    global_means = partials.groupBy("a", "b").agg(
        *[
            weighted_mean(F.col(f"mean_{side}"), count).alias(f"centre_{side}")
            for side in "ab"
        ]
    )
    delta_a, delta_b = (
        F.col(f"mean_{side}") - F.col(f"centre_{side}") for side in "ab"
    )
    # Safe to broadcast: there is one row per column pair, regardless of input size.
    return (
        partials.join(F.broadcast(global_means), ["a", "b"])
        .groupBy("a", "b")
        .agg(
            F.sum(count).alias("rows"),
            F.first("centre_a").alias("mean_a"),
            F.first("centre_b").alias("mean_b"),
            F.sum(F.col("squares_a") + count * delta_a * delta_a).alias("squares_a"),
            F.sum(F.col("squares_b") + count * delta_b * delta_b).alias("squares_b"),
            F.sum(F.col("products") + count * delta_a * delta_b).alias("products"),
            (
                (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
            ).alias("varies"),
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair; null if either column is constant."""
    last_index = len(columns) - 1
    pairs = (
        df.sparkSession.range(last_index, numPartitions=1)
        .toDF("a")
        .withColumn("b", F.explode(F.sequence(F.col("a") + 1, F.lit(last_index))))
    )

    def get_column_name(index_col: str) -> Column:
        return F.lit(list(columns))[F.col(index_col)].alias(f"column_{index_col}")

    coefficient = F.try_divide("products", F.sqrt("squares_a") * F.sqrt("squares_b"))
    return pairs.join(pairwise_moments(df, columns), ["a", "b"], "left").select(
        get_column_name("a"),
        get_column_name("b"),
        F.coalesce("rows", F.lit(0)).alias("observations"),
        F.when(F.col("varies"), coefficient).alias("correlation"),
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one partition's moments, processing rows with the same null pattern together."""
    moments = None
    for batch in batches:
        moments = moments or _Moments(batch.num_columns)
        values = feature_matrix(batch.columns)
        null_bits = np.ascontiguousarray(np.packbits(np.isnan(values), axis=1))
        null_patterns = null_bits.view(f"V{null_bits.shape[1]}").ravel()
        for pattern in np.unique(null_patterns):
            moments.add(values[null_patterns == pattern])
    if moments:
        yield moments.as_batch()


class _Moments:
    """Running moment matrices. Entry (a, b) describes column a where a and b are both non-null."""

    def __init__(self, width: int):
        self.rows, self.mean, self.squares, self.products = np.zeros((4, width, width))
        self.min, self.max = np.full((2, width, width), np.nan)

    def add(self, chunk: np.ndarray) -> None:
        """Merge in rows that share the same null pattern (Chan, Golub and LeVeque, 1979)."""
        non_null_cols = np.flatnonzero(~np.isnan(chunk[0]))
        values = chunk[:, non_null_cols].T
        pairs = np.ix_(non_null_cols, non_null_cols)
        mean = values.mean(axis=1, keepdims=True)
        products = (values - mean) @ (values - mean).T
        delta = mean - self.mean[pairs]
        fraction = len(chunk) / (self.rows[pairs] + len(chunk))
        weight = self.rows[pairs] * fraction

        self.products[pairs] += products + weight * delta * delta.T
        self.squares[pairs] += products.diagonal()[:, None] + weight * delta * delta
        self.mean[pairs] += delta * fraction
        self.rows[pairs] += len(chunk)
        self.min[pairs] = np.fmin(self.min[pairs], values.min(axis=1, keepdims=True))
        self.max[pairs] = np.fmax(self.max[pairs], values.max(axis=1, keepdims=True))

    def as_batch(self) -> pa.RecordBatch:
        a, b = np.triu(self.rows).nonzero()
        arrays = {"a": a, "b": b, "rows": self.rows[a, b].astype(np.int64)}
        arrays["products"] = self.products[a, b]
        for side, pairs in (("a", (a, b)), ("b", (b, a))):
            for stat in ("mean", "squares", "min", "max"):
                arrays[f"{stat}_{side}"] = getattr(self, stat)[pairs]
        return pa.record_batch(arrays)
