"""Global sums of statistics that are most efficiently computed per Arrow batch."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    index_col: str,
    *value_cols: str,
) -> DataFrame:
    """Sum the matrices that `batch_fn` returns for the batches of `df`.

    Matrix columns map to `value_cols`, and row indices to `index_col`. Each task emits one partial
    sum with all-zero rows dropped, so the shuffle size does not grow with a partition's row count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(batch) for batch in batches)
        if np.ndim(total):
            nonzero_rows = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch(
                [nonzero_rows, *total[nonzero_rows].T.astype(float)],
                [index_col, *value_cols],
            )

    schema = ", ".join(
        [f"{index_col} bigint", *[f"{name} double" for name in value_cols]]
    )
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    return df.mapInArrow(sum_partition, schema).groupBy(index_col).agg(*sum_exprs)


def collect_sums(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Collect the sum of `batch_fn` over all batches. Its `shape` must not depend on the data."""
    sums_df = sum_batches(
        df, lambda batch: batch_fn(batch).reshape(-1, 1), "cell", "total"
    )
    sums, table = np.zeros(shape), sums_df.toArrow()
    sums.flat[table["cell"].to_numpy()] = table["total"].to_numpy()
    return sums
