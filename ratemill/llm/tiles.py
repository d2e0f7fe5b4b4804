"""Find connected components within groups of any size without materializing all pairs.

Each member has a `label`, and members with the same label are known to be connected. A group is
split into tiles of bounded weight such that any two members with different labels share a tile. A
task compares the pairs in a tile that are not yet connected and emits at most one edge per label.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.llm.ragged import slices_by_size, run_bounds
from ratemill.llm.shingles import PairPredicate
from ratemill.operators.components import connected_components
from ratemill.operators.joins import lookup_join, skew_safe_join
from ratemill.workspace import materialize

# Expected number of random members replicated to every slice of a large group, besides its root.
_NUM_ANCHORS = 3


def with_component_labels(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add `label`: the component root of the member's `node`, or the node itself if isolated."""
    joined = lookup_join(members, components, "node", "left")
    return joined.withColumn("label", F.coalesce("root", "node")).drop("root")


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components using new edges between their labels, iterating only over those edges."""
    edges = materialize(edges)
    if edges.isEmpty():
        return components
    merged = materialize(connected_components(edges))
    relabeled = with_component_labels(components.toDF("member", "node"), merged).select(
        "member", "label"
    )
    return materialize(merged.union(relabeled).distinct())


def merge_groups_by_dominant_label(members: DataFrame, threshold: int) -> DataFrame:
    """Merge groups that have the same heaviest label, where its weight exceeds `threshold`.

    A large duplicate cluster spans many groups. Merging them lets it be compared with the remaining
    members of all those groups at once.
    """
    weights = members.groupBy("group", "label").agg(F.sum("weight").alias("weight"))
    merged_id = F.xxhash64(F.max(F.struct("weight", "label"))["label"]).alias("pool")
    mapping = materialize(
        weights.filter(F.col("weight") > threshold).groupBy("group").agg(merged_id)
    )
    joined = lookup_join(members, mapping, "group", "left")
    return (
        joined.withColumn("group", F.coalesce("pool", "group")).drop("pool").distinct()
    )


def build_anchored_slices(members: DataFrame, capacity: int) -> DataFrame:
    """Split each `group` into slices of about `capacity` total `weight` that share a few anchors.

    The cost is linear. This fully covers a single-slice group and connects most of a large group of
    duplicates. Returns `tile`, `node` and `label`.
    """
    sizes = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / capacity).alias("slices"),
        F.count("*").alias("members"),
    )
    node_hash = F.xxhash64("node")
    n_slices = F.least("slices", "members")
    is_sampled = (
        F.pmod(F.xxhash64(node_hash), F.greatest("members", F.lit(1000))) < _NUM_ANCHORS
    )
    slice_ids = F.when(
        (F.col("node") == F.col("group")) | is_sampled,
        F.sequence(F.lit(0), n_slices - 1),
    )
    return (
        skew_safe_join(members, sizes, "group")
        .withColumn(
            "slice",
            F.explode(slice_ids.otherwise(F.array(F.pmod(node_hash, n_slices)))),
        )
        .select(
            F.xxhash64("group", "slice").alias("tile"),
            "node",
            F.col("node").alias("label"),
        )
    )


def build_covering_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Split each `group` with multiple labels into tiles. Returns `tile`, `node` and `label`.

    A small group is a single tile. In a large group, members with the heaviest label form the core
    and the rest are non-core (`loose`). Both are sliced, and each non-core slice is paired with
    every other slice. Core slices are never paired with each other, so a huge group of duplicates
    with a few outliers has linear cost.
    """
    total = F.col("total")
    core = F.col("core")
    node_hash = F.xxhash64("node")
    is_large = total > 2 * capacity
    plans = (
        members.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.sum("weight").alias("total"),
            F.max(F.struct("weight", "label")).alias("core"),
        )
        .filter(total > core["weight"])
        .select(
            "group",
            F.when(is_large, core["label"]).alias("core_label"),
            F.when(is_large, F.ceil((total - core["weight"]) / capacity))
            .otherwise(1)
            .alias("loose"),
            F.when(is_large, F.ceil(core["weight"] / capacity))
            .otherwise(0)
            .alias("cores"),
        )
    )
    in_core = F.col("label") == F.col("core_label")
    n_loose = F.col("loose")
    n_core = F.col("cores")
    slice_id = F.when(in_core, n_loose + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_loose)
    )
    partner_ids = F.sequence(
        F.lit(0), F.when(in_core, n_loose).otherwise(n_loose + n_core) - 1
    )
    tile_id = F.xxhash64(
        "group", F.least(slice_id, "partner"), F.greatest(slice_id, "partner")
    )
    return (
        lookup_join(members, materialize(plans), "group")
        .withColumn("partner", F.explode(partner_ids))
        .filter((F.col("partner") != slice_id) | (n_core == 0))
        .select(tile_id.alias("tile"), "node", "label")
    )


def link_tiles(
    tiles: DataFrame,
    payloads: DataFrame,
    make_test: Callable[[list[bytes]], PairPredicate],
    portion_bytes: int,
) -> DataFrame:
    """Return edges between labels with the same connectivity as the matching pairs in each tile.

    `payloads` has `node` and a binary `payload`. Small tiles are processed together, in batches of
    about `portion_bytes` of payload.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches, portion_bytes):
            labels, label_ids = np.unique(
                table["label"].to_numpy(), return_inverse=True
            )
            is_match = make_test(table["payload"].to_numpy().tolist())
            roots = _find_component_roots(
                run_bounds(table["tile"].to_numpy()), label_ids, is_match
            )
            changed = labels[roots] != labels
            yield pa.record_batch(
                {"node": labels[changed], "root": labels[roots[changed]]}
            )

    with_payloads = skew_safe_join(tiles, payloads, "node").select(
        "tile", "label", "payload"
    )
    partitioned = with_payloads.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(find_edges, "node long, root long")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], portion_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by tile, splitting only at tile boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        bounds = run_bounds(table["tile"].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(table["payload"]).to_numpy(), bounds[:-1]
        )
        for chunk in slices_by_size(sizes[:-1], portion_bytes):
            yield table[bounds[chunk.start] : bounds[chunk.stop]]
        pending = table[bounds[-2] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_component_roots(
    bounds: np.ndarray, label_ids: np.ndarray, is_match: PairPredicate
) -> np.ndarray:
    """Return the smallest label index in each label's connected component.

    Each row is compared with the rows 1, 2, ... positions after it in the same tile.
    """
    roots = np.arange(label_ids.max() + 1)
    rows = np.arange(len(label_ids))
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    for distance in range(1, np.diff(bounds).max()):
        rows = rows[rows + distance < tile_ends[rows]]
        candidates = rows[roots[label_ids[rows]] != roots[label_ids[rows + distance]]]
        matched = candidates[is_match(candidates, candidates + distance)]
        roots = _union_roots(roots, label_ids[matched], label_ids[matched + distance])
    return roots


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while np.any(roots[left] != roots[right]):
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
    return roots
