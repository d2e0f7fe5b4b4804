"""Corpus preprocessing pipeline from raw documents to packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the document
schema. See each operator for how it handles null, duplicate and very long rows.
"""

from pyspark.sql import DataFrame, SparkSession

from ratemill.llm.decontamination import drop_contaminated
from ratemill.llm.exact_dedup import drop_exact_duplicates
from ratemill.llm.language_id import filter_by_language, train_language_model
from ratemill.llm.near_dedup import drop_near_duplicates
from ratemill.llm.queries import build_packing_plan, read_dataset
from ratemill.llm.tasks import limit_arrow_batch_size
from ratemill.workspace import scratch_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a known language."""
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and treating null as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster, plus all rows with no words or no ID."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a whole shorter item."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence; a null text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet to shared scratch storage."""
    docs = read_dataset(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
