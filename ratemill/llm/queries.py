"""Queries that run the corpus operators with production settings on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.llm.decontamination import find_contamination
from ratemill.llm.exact_dedup import find_exact_duplicates
from ratemill.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from ratemill.llm.language_id import identify_languages, train_language_model
from ratemill.llm.licenses import NOTICES, scan_licenses
from ratemill.llm.near_dedup import find_near_duplicates
from ratemill.llm.packing import pack_pieces, tokenize_pieces
from ratemill.llm.sharding import (
    assign_slots,
    assign_shards,
    build_uniform_layout,
    add_shard,
)
from ratemill.llm.survivors import document_id
from ratemill.llm.tasks import limit_arrow_batch_size, utf8_bytes
from ratemill.llm.token_files import read_token_files, write_token_files
from ratemill.llm.tokenizing import tokenizer_path
from ratemill.llm.warc import read_archives, resolve_revisits, write_archives
from ratemill.sources.files import SharedPath
from ratemill.workspace import materialize, scratch_folder

SEQUENCE_LENGTH = 4096
# Notice phrases whose occurrences are counted in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

_ROW_GROUP_BYTES = 64 << 20


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Limit the session's Arrow batch size for long texts and read `NAME.parquet`.

    A single small file would be scanned by one task, so it is repartitioned across cores.
    """
    limit_arrow_batch_size(spark)
    path = SharedPath(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(path.location)
    if path.is_file() and path.size() < _ROW_GROUP_BYTES:
        size_mb = path.size() // 2**20 + 1
        return df.repartition(min(spark.sparkContext.defaultParallelism, size_mb))
    return df


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed 4096-token sequences and its checksum."""
    pieces = tokenize_pieces(
        docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_LENGTH, end_id=1
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return build_packing_plan(read_dataset(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    docs, items = (
        read_dataset(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact deduplication decision, ignoring whitespace."""
    return find_exact_duplicates(read_dataset(spark, data_dir, "documents")).drop(
        "row_key"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them to measure accuracy."""
    docs = read_dataset(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    docs = read_dataset(spark, data_dir, "documents")
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(docs, output_dir, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    stored = read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 16 shards, and its shard after adding a 17th."""
    layout = build_uniform_layout(regions=4, racks_per_region=2, shards_per_rack=2)
    text = utf8_bytes("text")
    docs = read_dataset(spark, data_dir, "documents").select(
        document_id(),
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded = assign_slots(
        materialize(assign_shards(docs, layout)), order_by=docs.columns
    )
    resharded = assign_shards(sharded, add_shard(layout), output="grown_shard")
    return resharded.select(
        *docs.columns, F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of their two-word shingles."""
    docs = read_dataset(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=2, similarity=0.8).drop("row_key")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions and a score for how restrictive they are."""
    base_matches = F.filter("places", lambda match: match["phrase"].isin(*BASE_PHRASES))

    def label_if_found(phrase: str) -> Column:
        return F.when(F.array_contains(F.col("places.phrase"), phrase), NOTICES[phrase])

    base_labels = F.array_compact(F.array(*map(label_if_found, BASE_PHRASES)))
    return scan_licenses(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "expression",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC files and read back each page's record."""
    output_dir = scratch_folder(spark, "archives")
    write_archives(
        read_dataset(spark, data_dir, "pages"), output_dir, min_payload_bytes=0
    )
    records = read_archives(spark, output_dir)
    sized = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    resolved = resolve_revisits(
        materialize(sized.drop("payload", "url")), ["payload_bytes"]
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_dataset(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(label_by_markup(pages)))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
