"""Per-source column profiling for wide tables of string columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.numbers import to_number, weighted_mean
from ratemill.functions.text import is_blank
from ratemill.operators.frames import values_to_df, union_all, unpivot

ALL_SOURCES = "all"

# Whole-stage codegen is limited to 100 fields, so wide tables are scanned in column groups.
_SKETCHES_PER_SCAN = 36
_VALUE_COUNTS_SCHEMA = """
    source string, column_name string, tally array<struct<values:string,counts:bigint>>
"""


def profile_columns(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null and blank counts and numeric count, min, max and mean per `source` and column.

    Most columns have low cardinality, so values are counted within each Arrow batch and each
    distinct string is parsed once per batch instead of once per row. Raw values are never shuffled.
    """
    batch_counts = _cast_to_string(loans, ["source"], columns).mapInArrow(
        _count_values, _VALUE_COUNTS_SCHEMA
    )
    value_counts = batch_counts.select("source", "column_name", F.inline("tally"))
    value = F.col("values")
    count = F.col("counts")
    number = F.col("number")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    null_count = count_where(value.isNull())
    blank_count = count_where(is_blank(value))
    return (
        value_counts.withColumn("number", to_number(value))
        .groupBy("source", "column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            null_count.alias("null_rows"),
            blank_count.alias("blank_rows"),
            ((null_count + blank_count) / F.sum(count)).alias("missing_rate"),
            count_where(number.isNotNull()).alias("number_rows"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            weighted_mean(number, F.when(number.isNotNull(), count)).alias(
                "mean_value"
            ),
        )
    )


def estimate_cardinality(
    loans: DataFrame, columns: Sequence[str], sources: Sequence[str]
) -> DataFrame:
    """Compute each column's non-null count and approximate distinct count, per source and overall.

    Each column is read once into a HyperLogLog sketch per source; the overall estimate is their
    union. With 2**14 registers the standard error is below 1%.
    """
    sketches = union_all(
        _build_hll_sketches(loans, columns[start : start + _SKETCHES_PER_SCAN])
        for start in range(0, len(columns), _SKETCHES_PER_SCAN)
    )
    estimates = (
        _with_all_sources_rollup(sketches)
        .groupBy("source", "column_name")
        .agg(
            F.sum("value.filled").alias("filled_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("value.sketch")).alias(
                "distinct_estimate"
            ),
        )
    )
    expected_keys = values_to_df(loans.sparkSession, "column_name", columns).withColumn(
        "source", F.explode(F.lit([*sources, ALL_SOURCES]))
    )
    return expected_keys.join(estimates, ["source", "column_name"], "left").fillna(0)


def estimate_quantiles(
    loans: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate percentiles of each column's numeric values, per source and overall.

    The relative rank error is at most 1/`accuracy`.
    """
    numeric_df = _cells(loans, ["source"], columns).withColumn(
        "value", to_number(F.col("value")).cast("double")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        _with_all_sources_rollup(numeric_df)
        .groupBy("source", "column_name")
        .agg(
            F.count("value").alias("value_count"),
            F.percentile_approx("value", probabilities, accuracy).alias("estimates"),
        )
        .select("*", F.posexplode("estimates").alias("at", "estimate"))
        .select(
            "source",
            "column_name",
            F.lit(list(percentiles))[F.col("at")].alias("percentile"),
            "value_count",
            "estimate",
        )
    )


def frequent_values(
    loans: DataFrame, columns: Sequence[str], inverse_support: int = 200
) -> DataFrame:
    """Return exact counts of the values in at least 1/`inverse_support` of a column's rows."""
    total_rows = loans.agg(F.count("*")).scalar()
    return (
        _cells(loans, [], columns)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") * inverse_support >= total_rows)
    )


def _build_hll_sketches(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Hash values first, because the sketch would otherwise skip empty strings.
    hashes = [
        f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}" for name in columns
    ]
    agg_exprs = [
        F.expr(
            f"struct(count({name}) AS filled, hll_sketch_agg({name}, 14) AS sketch) AS {name}"
        )
        for name in columns
    ]
    by_source = loans.selectExpr("source", *hashes).groupBy("source").agg(*agg_exprs)
    return unpivot(by_source, ["source"], columns, "column_name")


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield value counts per source and column for each Arrow batch."""
    for batch in batches:
        for source in batch["source"].unique():
            rows = batch.filter(pc.equal(batch["source"], source)).drop_columns(
                ["source"]
            )
            value_counts = [column.value_counts() for column in rows.columns]
            offsets = np.cumsum([0, *map(len, value_counts)])
            yield pa.record_batch(
                {
                    "source": pa.repeat(source, len(value_counts)),
                    "column_name": rows.column_names,
                    "tally": pa.ListArray.from_arrays(
                        offsets, pa.concat_arrays(value_counts)
                    ),
                }
            )


def _cast_to_string(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.selectExpr(*id_cols, *[f"CAST({name} AS STRING)" for name in columns])


def _cells(df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return unpivot(
        _cast_to_string(df, id_cols, columns), id_cols, columns, "column_name"
    )


def _with_all_sources_rollup(df: DataFrame) -> DataFrame:
    return df.withColumn("source", F.explode(F.array("source", F.lit(ALL_SOURCES))))
