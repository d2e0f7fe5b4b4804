"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child of the selected node scores ln(u) / weight, where u is a hash of the row
key and the child's name, and the highest score wins (Weil et al., "CRUSH", SC 2006). A child is
selected in proportion to its weight, and its score is independent of its siblings. When the layout
changes, rows therefore move only out of subtrees that lost weight or into subtrees that gained it.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.operators.frames import with_optimizer_barrier
from ratemill.workspace import unique_name

# Total slices across all shards for slot numbering. Bounds the size of the broadcast offsets table.
_NUM_SLICES = 1 << 16


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    regions: int, racks_per_region: int, shards_per_rack: int
) -> list[Shard]:
    """Build a layout of equally weighted shards, numbered from 0."""
    racks = [
        (f"region-{region}", f"rack-{rack}")
        for region in range(regions)
        for rack in range(racks_per_region)
    ]
    return [
        Shard(n, *racks[n // shards_per_rack])
        for n in range(len(racks) * shards_per_rack)
    ]


def add_shard(layout: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Add a shard in its own region, so that rebalancing only moves rows to the new shard.

    Adding it to an existing rack would also move rows to the other shards in that region.
    """
    number = max(shard.number for shard in layout) + 1
    return [*layout, Shard(number, f"region-of-{number}", "rack-0", weight)]


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id", output: str = "shard"
) -> DataFrame:
    """Add or replace the `output` column with each row's shard number, without a shuffle.

    The shard depends only on `layout` and `key`. Rows with the same key, including null, share a
    shard. A shard with weight 0 gets no rows.
    """
    leaf_weights = {
        (s.region, s.rack, s.number): s.weight for s in layout if s.weight > 0
    }
    if not leaf_weights or len({shard.number for shard in layout}) < len(layout):
        raise ValueError(
            "a layout needs distinct shard numbers and some positive weight"
        )
    node_col, parents = unique_name("node"), [()]
    df = df.withColumn(node_col, F.lit(0))
    for depth in (1, 2, 3):
        weights: defaultdict[tuple, float] = defaultdict(float)
        for path, weight in leaf_weights.items():
            weights[path[:depth]] += weight
        df = with_optimizer_barrier(
            df, node_col, _select_child(F.col(key), F.col(node_col), parents, weights)
        )
        parents = list(weights)
    shard_numbers = F.lit([number for _, _, number in parents])
    return df.withColumn(output, shard_numbers[F.col(node_col)].cast("int")).drop(
        node_col
    )


def assign_slots(df: DataFrame, order_by: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add or replace `slot`, each row's contiguous zero-based index within its `shard`.

    Rows are ordered by a hash of `order_by` to randomize them for training. Rows that tie on those
    columns get adjacent slots in arbitrary order. Each shard is split into slices that are numbered
    in parallel, and only the slice counts are combined. `df` is read twice and must be
    deterministic.
    """
    slice_col = unique_name("slice")
    offset_col = unique_name("before")
    row_hash = F.xxhash64(*order_by)
    slices_per_shard = max(
        1, _NUM_SLICES // max(1, df.select("shard").distinct().count())
    )
    sliced = df.withColumn(
        slice_col, F.struct("shard", F.pmod(row_hash, slices_per_shard))
    )
    window = Window.partitionBy(f"{slice_col}.shard").orderBy(slice_col)
    counts = sliced.groupBy(slice_col).count()
    offsets = counts.select(
        slice_col, (F.sum("count").over(window) - F.col("count")).alias(offset_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy(slice_col).orderBy(row_hash, *order_by)
    )
    joined = sliced.join(F.broadcast(offsets), slice_col)
    return joined.withColumn("slot", F.col(offset_col) + row_number - 1).drop(
        slice_col, offset_col
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard, with a contiguous range of slots in each file."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir, mode="errorifexists")


def _select_child(
    key: Column, parent: Column, parents: list[tuple], weights: dict
) -> Column:
    """Return the index in `weights` of the highest-scoring child of `parents[parent]`.

    Only that node's children are scored, so the cost scales with fan-out rather than shard count.
    """
    children: dict[tuple, list[int]] = {path: [] for path in parents}
    for index, path in enumerate(weights):
        children[path[:-1]].append(index)
    names = F.lit([repr(path) for path in weights])
    weight_array = F.lit(list(weights.values()))
    scores = []
    for i in range(max(map(len, children.values()))):
        # Parents with fewer children wrap around. A repeated child gets the same score.
        child = F.lit([siblings[i % len(siblings)] for siblings in children.values()])[
            parent
        ]
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, names[child]), 12) + 0.5
        ) / 2.0**52
        scores.append(
            F.struct(
                (F.log(uniform) / weight_array[child]).alias("draw"),
                child.alias("child"),
            )
        )
    return F.array_max(F.array(*scores))["child"]
