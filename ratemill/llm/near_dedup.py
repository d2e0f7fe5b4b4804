"""Near-duplicate detection: MinHash signatures, a multi-index Hamming join and exact verification.

1. Compute a sketch of each text and deduplicate texts with identical shingle sets.
2. Use the Hamming join to build candidate clusters of texts connected through similar signatures.
3. Verify pairs within each cluster on the full shingle sets and take the connected components.
   There are no false positives; a pair is missed only if it spans two candidate clusters.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.llm.hamming_join import MultiIndex, hamming_components
from ratemill.llm.shingles import SKETCH_SCHEMA, PairPredicate, similarity_test, sketch
from ratemill.llm.survivors import document_key, apply_dedup_decisions
from ratemill.llm.tasks import map_texts, utf8_bytes
from ratemill.llm.tiles import (
    build_anchored_slices,
    build_covering_tiles,
    merge_components,
    link_tiles,
    with_component_labels,
)
from ratemill.operators.components import connected_components
from ratemill.operators.joins import lookup_join, skew_safe_join
from ratemill.workspace import materialize

# Bytes of text per unit of weight when sizing tiles.
_BYTES_PER_WEIGHT = 4096


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    index: MultiIndex | None = None,
    tile_size: int = 512,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least `similarity`.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component),
    `kept` (whether that is the row's own id) and `row_key` for each row. The default index misses
    an isolated pair at the threshold with probability below 1 in 10,000, and more similar pairs far
    less often. `tile_size` limits the work per task and does not affect the result.

    Null, empty and blank texts have no shingles and never match. A text shorter than a shingle is
    one shingle; long texts are not truncated. The threshold is inclusive. Rows with the same id
    share a component. Rows with a null id never match and are kept with a null component.
    """
    index = index or MultiIndex.for_similarity(similarity)
    sketches = materialize(
        _compute_sketches(docs, shingle_words, index.symbols, tile_size)
    )
    valid_sketches = sketches.filter(
        (F.col("n_shingles") > 0) & F.col("node").isNotNull()
    )
    representative = F.min(F.struct("node", "row_key", "weight", "signature")).alias(
        "first"
    )
    digest_groups = valid_sketches.groupBy("digest").agg(
        representative, F.count("*").alias("copies")
    )
    distinct_sketches = materialize(digest_groups.select("digest", "copies", "first.*"))

    signatures = distinct_sketches.select("node", F.col("signature").alias("payload"))
    clusters = hamming_components(signatures, index, tile_size).withColumnRenamed(
        "root", "group"
    )
    members = materialize(
        lookup_join(distinct_sketches["node", "row_key", "weight"], clusters, "node")
    )

    duplicate_roots = distinct_sketches.filter(F.col("copies") > 1).select(
        "digest", F.col("node").alias("root")
    )
    duplicate_edges = lookup_join(
        valid_sketches.select("digest", "node"), duplicate_roots, "digest"
    ).drop("digest")
    make_test = partial(
        similarity_test, width=shingle_words, threshold=Fraction(str(similarity))
    )
    components = _verify_candidate_clusters(
        docs, members, duplicate_edges, make_test, tile_size
    )
    return with_component_labels(
        sketches.select("row_key", "node", "n_shingles"), components
    ).select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.col("label").alias("component_id"),
        F.col("node").eqNullSafe(F.col("label")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, deduplicated by id and text."""
    return apply_dedup_decisions(
        docs, document_key(), find_near_duplicates(docs, shingle_words, similarity)
    )


def _compute_sketches(
    docs: DataFrame, width: int, symbols: int, tile_size: int
) -> DataFrame:
    text = utf8_bytes("text")
    sketch_col = map_texts(
        text, partial(sketch, width=width, symbols=symbols), SKETCH_SCHEMA, 1 << 20
    )
    weight = F.least(F.ceil(F.length(text) / _BYTES_PER_WEIGHT), F.lit(tile_size))
    sketches = docs.select(document_key(), weight, sketch_col).toDF(
        "row_key", "weight", "found"
    )
    return sketches.select(
        "row_key", F.col("row_key.doc_id").alias("node"), "weight", "found.*"
    )


def _verify_candidate_clusters(
    docs: DataFrame,
    members: DataFrame,
    known_edges: DataFrame,
    make_test: Callable[[list[bytes]], PairPredicate],
    tile_size: int,
) -> DataFrame:
    """Return the connected components of `known_edges` and all verified edges within clusters."""
    keyed_docs = docs.select(
        document_key().alias("row_key"), utf8_bytes("text").alias("payload")
    )
    texts = materialize(
        lookup_join(keyed_docs, members.select("row_key"), "row_key", "left_semi")
        .select(F.col("row_key.doc_id").alias("node"), "payload")
        .distinct()
    )
    find_edges = partial(
        link_tiles, payloads=texts, make_test=make_test, portion_bytes=128 << 10
    )
    initial_edges = find_edges(build_anchored_slices(members, tile_size))
    components = materialize(connected_components(initial_edges.union(known_edges)))

    cluster_weights = members.groupBy("group").agg(F.sum("weight").alias("total"))
    oversized_clusters = skew_safe_join(
        members,
        cluster_weights.filter(F.col("total") > tile_size),
        "group",
        "left_semi",
    )
    unresolved_members = materialize(
        with_component_labels(oversized_clusters, components)
    )
    if unresolved_members.isEmpty():
        return components
    return merge_components(
        components, find_edges(build_covering_tiles(unresolved_members, tile_size))
    )
