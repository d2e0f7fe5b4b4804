"""Exact deduplication with deterministic block ids, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted and assigned integer ids (the `name`
column), so two blocks share an id if and only if they are equal. Adjacent ids are paired and
assigned new ids until each text is reduced to a single id (Karp, Miller and Rosenberg, STOC 1972).
Hashes are only used for partitioning, so a collision cannot produce a false duplicate. The text
itself is shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratemill.llm.survivors import document_key, apply_dedup_decisions
from ratemill.operators.frames import with_optimizer_barrier, union_all
from ratemill.operators.joins import skew_safe_join
from ratemill.workspace import materialize

BLOCK_BYTES = 4096

# Ignored when comparing texts: space, tab, line feed, vertical tab, form feed, carriage return.
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_NUM_BUCKETS = 1 << 20
# Hot blocks are salted, targeting 1/_SHARES of all blocks per salt and at least _MIN_LANE.
# This gives at most _SHARES hot keys, with at most 2 * _SHARES salted keys in total.
_SHARES = 100_000
_MIN_LANE = 64


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group rows with identical text, ignoring whitespace, and choose one row to keep per group.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the text without
    whitespace; not used for grouping) and `row_key` for each row.

    The row with the most characters is kept, with ties broken by smallest id, nulls last. Fully
    duplicated rows are reduced to a single copy. Null text is treated as empty, and there is no
    limit on text length.
    """
    blocks = _blocks(docs, block_bytes)
    block_metadata = materialize(blocks.drop("value"))
    total_blocks, max_doc_blocks = block_metadata.agg(
        F.count("*"), F.coalesce(F.max("width"), F.lit(1))
    ).first()
    content_ids = _reduce_to_content_ids(
        _assign_block_ids(blocks, block_metadata, total_blocks), max_doc_blocks
    )

    rows = block_metadata.filter(F.col("position") == 0).select(
        "row_key",
        "n_chars",
        "text_sha256",
        F.monotonically_increasing_id().alias("serial"),
    )
    rows = materialize(skew_safe_join(rows, content_ids, "row_key"))
    doc_id = F.col("row_key.doc_id")
    sort_key = F.struct(-F.col("n_chars"), doc_id.isNull(), "row_key", "serial")
    groups = rows.groupBy("name", "level").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    return skew_safe_join(rows, groups, ["name", "level"]).select(
        doc_id,
        F.col("best.row_key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("best.serial")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept."""
    return apply_dedup_decisions(
        docs, document_key(), find_exact_duplicates(docs, block_bytes)
    )


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """Remove whitespace and explode each text into one row per block of up to `size` bytes.

    `width` is the number of blocks in the text. An empty text produces one empty block.
    """
    text = normalized = F.coalesce(F.col("text").cast("string"), F.lit(""))
    for character in _WHITE_SPACE:
        normalized = F.replace(normalized, F.lit(character))
    doc_fields = F.struct(
        document_key().alias("row_key"),
        F.length(text).alias("n_chars"),
        normalized.cast("binary").alias("bytes"),
    )
    texts = with_optimizer_barrier(
        docs.select("doc_id", "text"), "facts", doc_fields
    ).select("facts.*")
    num_blocks = F.greatest(F.ceil(F.length("bytes") / size), F.lit(1)).cast("int")
    value = F.substring("bytes", F.col("position") * size + 1, size)
    return texts.withColumn(
        "position", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).select(
        "row_key",
        "position",
        num_blocks.alias("width"),
        value.alias("value"),
        _fingerprint(value).alias("fingerprint"),
        "n_chars",
        F.when(F.col("position") == 0, F.sha2("bytes", 256)).alias("text_sha256"),
    )


def _assign_block_ids(
    blocks: DataFrame, block_metadata: DataFrame, total_blocks: int
) -> DataFrame:
    """Assign an id to each block. Hot blocks are salted to avoid skew, and their ids merged."""
    rows_per_salt = max(_MIN_LANE, -(-total_blocks // _SHARES))
    hot_keys = (
        block_metadata.groupBy("fingerprint")
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("lanes"))
        .filter(F.col("lanes") > 1)
    )
    salt = F.pmod(
        F.xxhash64("row_key", "position", F.spark_partition_id()), F.col("lanes")
    )
    is_first_copy = F.rank().over(_bucket_value_window()) == F.row_number().over(
        _bucket_value_window()
    )
    representative = F.when(F.col("lanes").isNotNull() & is_first_copy, F.col("value"))
    block_ids = materialize(
        blocks.join(F.broadcast(hot_keys), "fingerprint", "left")
        .withColumn("bucket", F.pmod(F.xxhash64("fingerprint", salt), _NUM_BUCKETS))
        .select(
            "row_key", "position", "width", _name(), representative.alias("witness")
        )
    )
    canonical_ids = block_ids.filter(F.col("witness").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("witness")).alias("merged")
    )
    return block_ids.join(F.broadcast(canonical_ids), "name", "left").select(
        "row_key", "position", "width", F.coalesce("merged", "name").alias("name")
    )


def _reduce_to_content_ids(block_ids: DataFrame, max_doc_blocks: int) -> DataFrame:
    """Reduce block ids pairwise, returning the final id (`name`) and its `level` per `row_key`."""
    level_results = []
    for level in range((max_doc_blocks - 1).bit_length() + 1):
        if level:
            block_ids = materialize(
                _assign_pair_ids(block_ids.filter(F.col("width") > 1))
            )
        fully_reduced = block_ids.filter(F.col("width") == 1)
        level_results.append(
            fully_reduced.select("row_key", "name", F.lit(level).alias("level"))
        )
    return union_all(level_results).distinct()


def _assign_pair_ids(block_ids: DataFrame) -> DataFrame:
    """Replace each pair of adjacent ids with a new id. A trailing unpaired id is padded with 0."""
    position = F.col("position")
    sides = [
        F.max(F.when(position % 2 == side, F.col("name")).otherwise(0))
        for side in (0, 1)
    ]
    pairs = block_ids.groupBy(
        "row_key",
        F.shiftright(position, 1).alias("position"),
        F.shiftright(F.col("width") + 1, 1).alias("width"),
    ).agg(F.struct(*sides).alias("value"))
    bucket = F.pmod(_fingerprint(F.col("value")), _NUM_BUCKETS)
    pair_ids = (
        pairs.select("value")
        .distinct()
        .withColumn("bucket", bucket)
        .select("value", _name())
    )
    return skew_safe_join(pairs, pair_ids, "value").drop("value")


def _name() -> Column:
    """Build a positive id from `bucket` and the dense rank of `value` within that bucket."""
    rank = F.dense_rank().over(_bucket_value_window()).cast("long")
    return (rank * _NUM_BUCKETS + F.col("bucket")).alias("name")


def _bucket_value_window() -> WindowSpec:
    return Window.partitionBy("bucket").orderBy("value")


def _fingerprint(value: Column) -> Column:
    return F.xxhash64(value)
