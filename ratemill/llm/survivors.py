"""Apply deduplication decisions computed on a narrow projection to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.operators.joins import lookup_join
from ratemill.workspace import materialize, unique_name


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return a non-null composite key that distinguishes documents with duplicate or null IDs."""
    return F.struct(
        document_id(), F.xxhash64(F.col("text").cast("string")).alias("variant")
    )


def apply_dedup_decisions(
    df: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return one row for each `key` marked as kept, with its columns unchanged.

    `decisions` has `row_key` and `kept` for each evaluated row; all rows without a decision are
    retained. Only dropped or duplicated keys are joined, so the full rows are not shuffled as long
    as there are few such keys.
    """
    key_col = unique_name("key")
    affected_keys = materialize(
        decisions.groupBy(F.col("row_key").alias(key_col))
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    keyed = df.withColumn(key_col, key)
    retained = lookup_join(keyed, affected_keys.select(key_col), key_col, "left_anti")
    duplicate_keys = affected_keys.filter("kept").select(key_col)
    if not duplicate_keys.isEmpty():
        deduped = lookup_join(
            keyed, duplicate_keys, key_col, "left_semi"
        ).dropDuplicates([key_col])
        retained = retained.union(deduped)
    return retained.drop(key_col)
