"""Generic DataFrame utilities shared by the loan jobs."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.errors import LayoutError


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by position, using the column names of the first.

    Column types must match, since Spark would silently coerce a string and a decimal to a double.
    """
    first, *others = dfs
    expected_types = [dtype for _, dtype in first.dtypes]
    for position, df in enumerate(others, start=2):
        if [dtype for _, dtype in df.dtypes] != expected_types:
            raise LayoutError(
                f"the column types of input {position} differ from those of input 1"
            )
    return reduce(DataFrame.union, others, first)


def with_optimizer_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but make its expression opaque to the optimizer.

    Predicate pushdown inlines a projected expression into the filter, which repeats expensive
    parsing for every reference. Spark cannot inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key` within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no partial aggregation and sends all rows of a key to one task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)


def unpivot(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Unpivot `value_cols` to long format, with column names in `name_col` and values in `value`.

    Unlike `DataFrame.unpivot`, the generated code is one small loop regardless of column count.
    """
    names = ", ".join(f"'{name}'" for name in value_cols)
    exploded = df.selectExpr(
        *id_cols, f"posexplode(array({', '.join(value_cols)})) AS (at, value)"
    )
    return exploded.selectExpr(*id_cols, f"array({names})[at] AS {name_col}", "value")


def values_to_df(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Create a single-column DataFrame from a short list, so reports can include empty groups."""
    return spark.createDataFrame(pa.table({column: pa.array(values, pa.string())}))
