"""Cluster signatures within a Hamming distance using multi-index hashing.

Signatures are split into chunks. If two differ in fewer than `chunks * (errors + 1)` symbols, some
chunk differs in at most `errors` of them (Norouzi, Punjani and Fleet, CVPR 2012). Every chunk is
indexed once for each way to mask that many symbols, so such a pair always shares a key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.llm.ragged import MIXER, to_list_array, run_bounds
from ratemill.llm.shingles import PairPredicate
from ratemill.llm.tiles import (
    build_covering_tiles,
    merge_components,
    link_tiles,
    merge_groups_by_dominant_label,
    with_component_labels,
)
from ratemill.operators.components import connected_components
from ratemill.operators.joins import skew_safe_join
from ratemill.workspace import materialize

_ENTRIES_PER_CELL = 1 << 17
_ENTRIES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class MultiIndex:
    """Index for signatures of `chunks * chunk_symbols` bytes, allowing `errors` per chunk."""

    chunks: int
    chunk_symbols: int
    errors: int = 1

    @classmethod
    def for_similarity(
        cls, similarity: float, symbols: int = 192, max_miss_rate: float = 1e-4
    ) -> Self:
        """Return the most selective index that stays within `max_miss_rate` at `similarity`."""
        for chunk_symbols in range(16, 1, -1):
            index = cls(symbols // chunk_symbols, chunk_symbols)
            if index.miss_chance(similarity) <= max_miss_rate:
                return index
        raise ValueError(
            f"{symbols} symbols are too few for a similarity of {similarity}"
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which a pair is guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        return self.chunks * math.comb(self.chunk_symbols, self.errors)

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative probability for two sets with the given similarity.

        A pair is missed when the distance between its MinHash signatures exceeds `radius`.
        """
        n = self.symbols
        return sum(
            math.comb(n, d) * (1 - similarity) ** d * similarity ** (n - d)
            for d in range(self.radius + 1, n + 1)
        )

    def matrix(self, signatures: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, self.symbols)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each chunk of each signature once per combination of masked symbols."""
        chunks = signatures.reshape(-1, self.chunks, self.chunk_symbols)
        position_sets = combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.errors
        )
        keys = []
        for mask_idx, unmasked_positions in enumerate(position_sets):
            key = (
                np.arange(self.chunks, dtype=np.uint64) + mask_idx * self.chunks
            ) * MIXER
            for position in unmasked_positions:
                key = (key ^ key >> np.uint64(32) ^ chunks[:, :, position]) * MIXER
            keys.append(key)
        return np.concatenate(keys, axis=1)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left != right).sum(axis=1, dtype=np.uint16) <= self.radius


def hamming_components(
    signatures: DataFrame, index: MultiIndex, tile_size: int
) -> DataFrame:
    """Return the connected components formed by linking signatures at most `index.radius` apart.

    `signatures` must have `node` and `payload` columns and is read several times. Each bucket
    member is first compared with the bucket's leader, which connects duplicates in linear time.
    Members that remain disconnected are then compared exhaustively, so bucket size is not capped.
    """

    def are_close(left: pa.Array, right: pa.Array) -> pa.Array:
        matrices = (index.matrix(side.to_pylist()) for side in (left, right))
        return pa.array(index.are_close(*matrices))

    def make_predicate(payloads: list[bytes]) -> PairPredicate:
        matrix = index.matrix(payloads)
        return lambda left, right: index.are_close(matrix[left], matrix[right])

    entries = materialize(_find_colliding_entries(signatures, index))
    buckets = entries.groupBy("group").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    entries = materialize(skew_safe_join(entries, buckets, "group"))
    pairs = (
        entries.filter(F.col("node") != F.col("leader"))
        .select("node", "leader")
        .distinct()
    )
    leaders = signatures.select(
        F.col("node").alias("leader"), F.col("payload").alias("theirs")
    )
    candidates = skew_safe_join(
        skew_safe_join(pairs, signatures, "node"), leaders, "leader"
    )
    matches = candidates.filter(F.arrow_udf(are_close, "boolean")("payload", "theirs"))
    components = materialize(connected_components(matches.select("node", "leader")))

    unresolved = entries.filter(F.col("size") > 2).select(
        "group", "node", F.lit(1).alias("weight")
    )
    labelled = with_component_labels(unresolved, components)
    tiles = build_covering_tiles(
        materialize(merge_groups_by_dominant_label(labelled, tile_size // 32)),
        tile_size,
    )
    return merge_components(
        components, link_tiles(tiles, signatures, make_predicate, portion_bytes=1 << 20)
    )


def _find_colliding_entries(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return `group` (the key) and `node` for the index entries whose key is not unique.

    Nearly all keys are unique, so entries are shuffled as packed arrays to key ranges (cells) and
    only flattened into rows afterwards. Two entries in a batch are enough to prove a collision. Any
    more are flagged as `surplus` and spread over other cells, so even a hot key with a third of all
    rows does not overload one cell.
    """
    num_cells = np.uint64(
        signatures.count() * index.keys_per_signature // _ENTRIES_PER_CELL + 1
    )
    rows_per_batch = _ENTRIES_PER_BATCH // index.keys_per_signature + 1

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), rows_per_batch):
                rows = batch.slice(offset, rows_per_batch)
                keys = index.keys(index.matrix(rows["payload"].to_pylist())).ravel()
                order = np.argsort(keys)
                keys = keys[order]
                nodes = rows["node"].to_numpy()[order // index.keys_per_signature]
                is_surplus = np.zeros(len(keys), bool)
                is_surplus[2:] = keys[2:] == keys[:-2]
                primary_cells = (
                    keys[~is_surplus] >> np.uint64(32)
                ) * num_cells >> np.uint64(32)
                surplus_cells = np.full(is_surplus.sum(), keys.sum() % num_cells)
                yield _pack_entries_by_cell(
                    primary_cells, keys[~is_surplus], nodes[~is_surplus], surplus=False
                )
                yield _pack_entries_by_cell(
                    surplus_cells, keys[is_surplus], nodes[is_surplus], surplus=True
                )

    def find_collisions(cell: pa.Table) -> pa.Table:
        keys, nodes = (
            pc.list_flatten(cell[name]).to_numpy() for name in ("keys", "nodes")
        )
        is_surplus = np.repeat(
            cell["surplus"].to_numpy(), pc.list_value_length(cell["keys"])
        )
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_collision = is_surplus | (counts[inverse] > 1)
        return pa.table({"group": keys[is_collision], "node": nodes[is_collision]})

    packed_schema = "cell long, surplus boolean, keys array<long>, nodes array<long>"
    packed_entries = signatures.select("node", "payload").mapInArrow(
        partition_entries, packed_schema
    )
    return packed_entries.groupBy("cell").applyInArrow(
        find_collisions, "group long, node long"
    )


def _pack_entries_by_cell(
    cells: np.ndarray, keys: np.ndarray, nodes: np.ndarray, surplus: bool
) -> pa.RecordBatch:
    """Pack each run of consecutive entries with the same cell into one row."""
    bounds = run_bounds(cells)
    return pa.record_batch(
        {
            "cell": cells[bounds[:-1]].view(np.int64),
            "surplus": np.full(len(bounds) - 1, surplus),
            "keys": to_list_array(bounds, keys.view(np.int64)),
            "nodes": to_list_array(bounds, nodes),
        }
    )
