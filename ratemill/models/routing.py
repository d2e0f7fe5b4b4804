"""Vectorized routing of row batches to tree leaves inside a Spark task.

Bitmask lookups replace tree traversal. For each feature, a lookup table holds one bit per leaf that
marks whether a value can reach it, and ANDing the masks of all features leaves one set bit per tree
(based on Lucchese et al., "QuickScorer", SIGIR 2015). This takes 16 array lookups per row,
regardless of tree depth.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from ratemill.models.ensemble import Ensemble
from ratemill.schemas import FEATURES

# Table size grows with thresholds * leaves, so large ensembles get one table per group of trees.
_TREES_PER_TABLE = 256
# Route rows in chunks so that the intermediate arrays fit in the CPU cache.
_ROWS_PER_CHUNK = 1024


def feature_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a (rows, columns) NumPy matrix, with nulls as NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns]).T


@dataclass(frozen=True)
class LeafBoxes:
    """The region of feature space routed to each leaf. 2D arrays have shape (leaves, features)."""

    tree_no: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray
    takes_null: np.ndarray

    @classmethod
    def of(cls, model: Ensemble) -> "LeafBoxes":
        paths = list(model.paths())
        positions = {name: index for index, name in enumerate(FEATURES)}
        decisions = np.array(
            [
                (
                    leaf_no,
                    positions[split.feature],
                    split.condition,
                    is_yes,
                    split.missing_goes_yes,
                )
                for leaf_no, (_, _, path) in enumerate(paths)
                for split, is_yes in path
            ],
            dtype=[
                ("leaf", int),
                ("column", int),
                ("at", "f4"),
                ("yes", bool),
                ("null", bool),
            ],
        )
        low, high = np.full((2, len(paths), len(FEATURES)), np.nan, np.float32)
        takes_null = np.ones(low.shape, bool)
        indices = decisions["leaf"], decisions["column"]
        np.fmax.at(low, indices, np.where(decisions["yes"], np.nan, decisions["at"]))
        np.fmin.at(high, indices, np.where(decisions["yes"], decisions["at"], np.nan))
        np.logical_and.at(takes_null, indices, decisions["yes"] == decisions["null"])
        tree_no = np.array([tree_no for tree_no, _, _ in paths], int)
        leaf_values = np.array([leaf.value for _, leaf, _ in paths], float)
        return cls(tree_no, leaf_values, low, high, takes_null)

    @property
    def tested(self) -> np.ndarray:
        """Whether the path to each leaf splits on each feature. Unbounded sides are NaN."""
        return ~(np.isnan(self.low) & np.isnan(self.high))

    def interval_starts(self, column: int) -> np.ndarray:
        """Return the lower edge of each bin between a feature's thresholds, then NaN for nulls.

        NaN sorts last, so `bin_edges[1:].searchsorted(values, "right")` finds any value's bin.
        """
        bounds = np.union1d(self.low[:, column], self.high[:, column])
        return np.r_[-np.inf, bounds[~np.isnan(bounds)], np.nan].astype(np.float32)

    def admits(self, column: int, values: np.ndarray) -> np.ndarray:
        """Return a (values, leaves) mask of values that satisfy each leaf's splits on `column`."""
        values = values[:, None]
        out_of_bounds = (values < self.low[:, column]) | (
            values >= self.high[:, column]
        )
        return np.where(np.isnan(values), self.takes_null[:, column], ~out_of_bounds)


class LeafRouter:
    """Leaf lookup tables for one model. This is the only state serialized to scoring tasks."""

    def __init__(self, model: Ensemble):
        self._base_score = np.float32(model.base_score)
        self._tables = []
        self.leaf_values = np.empty(0, np.float32)
        self.tree_count = len(model.trees)
        for start in range(0, self.tree_count, _TREES_PER_TABLE):
            trees = slice(start, start + _TREES_PER_TABLE)
            boxes = LeafBoxes.of(replace(model, trees=model.trees[trees]))
            self._tables.append(
                (trees, _LeafBitmaskTable(boxes, len(self.leaf_values)))
            )
            self.leaf_values = np.append(
                self.leaf_values, boxes.value.astype(np.float32)
            )

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return the index of the leaf each row reaches in each tree, with shape (rows, trees)."""
        leaf_ids = np.empty((len(rows), self.tree_count), np.intp)
        for chunk in _chunks(rows):
            for trees, table in self._tables:
                leaf_ids[chunk, trees] = table.leaves(rows[chunk])
        return leaf_ids

    def running_sums(self, rows: np.ndarray) -> np.ndarray:
        """Return staged predictions with shape (rows, 1 + trees).

        Column 0 is the base score, and each later column adds one tree's leaf value in float32.
        """
        terms = np.empty((len(rows), 1 + self.tree_count), np.float32)
        terms[:, 0] = self._base_score
        terms[:, 1:] = self.leaf_values.take(self.leaves(rows))
        return np.cumsum(terms, axis=1, out=terms)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        predictions = np.empty(len(rows), np.float32)
        for chunk in _chunks(rows):
            predictions[chunk] = self.running_sums(rows[chunk])[:, -1]
        return predictions


class _LeafBitmaskTable:
    """Bitmasks of the reachable leaves for each feature and each bin between its thresholds."""

    def __init__(self, boxes: LeafBoxes, leaf_offset: int):
        leaves_per_tree = np.bincount(boxes.tree_no)
        word_bits = next(
            (size for size in (8, 16, 32) if leaves_per_tree.max() <= size), 64
        )
        words_per_tree = -(-leaves_per_tree // word_bits)
        word_count = words_per_tree.sum()
        self._first_word = np.cumsum(words_per_tree) - words_per_tree
        leaf_no = np.arange(len(boxes.tree_no))
        first_leaf_per_tree = np.cumsum(leaves_per_tree) - leaves_per_tree
        bit_no = (
            leaf_no
            + (self._first_word * word_bits - first_leaf_per_tree)[boxes.tree_no]
        )

        # Each word has an extra sentinel entry of 0, which is looked up when no bit is set.
        self._entries = np.arange(word_count) * (word_bits + 1)
        self._leaf_at = np.zeros(word_count * (word_bits + 1), np.intp)
        self._leaf_at[bit_no + bit_no // word_bits] = leaf_offset + leaf_no

        def pack_bitmasks(reachable: np.ndarray) -> np.ndarray:
            flags = np.zeros((len(reachable), word_count * word_bits), bool)
            flags[:, bit_no] = reachable
            return np.packbits(flags, axis=1, bitorder="little").view(
                f"<u{word_bits // 8}"
            )

        self._all_leaves = pack_bitmasks(np.ones((1, len(leaf_no)), bool))
        self._features = []
        for column in np.flatnonzero(boxes.tested.any(axis=0)):
            edges = boxes.interval_starts(column)
            self._features.append(
                (column, edges[1:], pack_bitmasks(boxes.admits(column, edges)))
            )

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        reachable = self._all_leaves.repeat(len(rows), axis=0)
        for column, edges, masks in self._features:
            reachable &= masks.take(
                edges.searchsorted(rows[:, column], "right"), axis=0
            )
        leaf_ids = self._leaf_at.take(self._entries + np.bitwise_count(reachable - 1))
        if len(self._entries) == len(self._first_word):
            return leaf_ids
        return np.add.reduceat(leaf_ids, self._first_word, axis=1)


def _chunks(rows: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, len(rows), _ROWS_PER_CHUNK)
    )
