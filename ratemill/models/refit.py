"""Refit the leaf values of an existing ensemble while keeping its splits fixed.

Standard boosting would scan the examples once per tree. However, the contribution of earlier trees
to a leaf's residual sum depends only on how many examples that leaf shares with each earlier leaf.
These co-occurrence counts take a single pass, and their size depends only on the model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.models.batches import collect_sums
from ratemill.models.ensemble import Ensemble
from ratemill.models.routing import LeafBoxes, LeafRouter, feature_matrix
from ratemill.models.scoring import model_inputs


@dataclass(frozen=True)
class RefitResult:
    """The refitted model, with the new value and example count of each leaf."""

    model: Ensemble
    values: np.ndarray
    examples: np.ndarray


def refit_leaves(
    examples_df: DataFrame,
    model: Ensemble,
    learning_rate: float = 0.3,
    l2_penalty: float = 1.0,
    leaves_per_pass: int = 1024,
) -> RefitResult:
    """Refit the leaf values one tree at a time.

    Each leaf is set to `learning_rate` * residual sum / (example count + `l2_penalty`).

    The co-occurrence matrix is quadratic in the number of leaves, so a model with more than
    `leaves_per_pass` leaves is refitted in several passes.
    """
    labelled_df = examples_df.filter(F.col("int_rate").isNotNull()).select(
        F.col("int_rate").cast("double"), *model_inputs(examples_df).values()
    )
    router = LeafRouter(model)
    tree_no = LeafBoxes.of(model).tree_no
    leaf_offsets = tree_no.searchsorted(np.arange(len(model.trees) + 1))
    leaf_values = np.zeros(len(tree_no))
    counts = np.zeros(len(tree_no), np.int64)

    for trees in _iter_tree_batches(leaf_offsets, leaves_per_pass):
        bounds = leaf_offsets[trees.start : trees.stop + 1]
        sums = _compute_leaf_sums(
            labelled_df, router, model.base_score, leaf_values, trees, bounds
        )
        for start, stop in zip(bounds, bounds[1:]):
            stats = sums[start - bounds[0] : stop - bounds[0]]
            leaf_counts = stats[:, 0]
            residual_sums = stats[:, 1]
            cooccurrence = stats[:, 2:]
            adjusted_sums = (
                residual_sums - cooccurrence @ leaf_values[bounds[0] : bounds[-2]]
            )
            counts[start:stop] = leaf_counts
            leaf_values[start:stop] = (
                learning_rate * adjusted_sums / (leaf_counts + l2_penalty)
            )
    return RefitResult(model.with_leaf_values(leaf_values), leaf_values, counts)


def _iter_tree_batches(
    leaf_offsets: np.ndarray, leaves_per_pass: int
) -> Iterator[slice]:
    """Yield slices of consecutive trees with at most `leaves_per_pass` leaves in total.

    A tree that exceeds the limit gets a batch of its own.
    """
    start, tree_count = 0, len(leaf_offsets) - 1
    while start < tree_count:
        max_stop = (
            leaf_offsets.searchsorted(leaf_offsets[start] + leaves_per_pass, "right")
            - 1
        )
        stop = max(int(max_stop), start + 1)
        yield slice(start, stop)
        start = stop


def _compute_leaf_sums(
    labelled_df: DataFrame,
    router: LeafRouter,
    base_score: float,
    leaf_values: np.ndarray,
    trees: slice,
    bounds: np.ndarray,
) -> np.ndarray:
    """Return the example count, residual sum and co-occurrence counts for each leaf of `trees`.

    Residuals account only for the base score and the trees refitted in earlier passes. `bounds`
    holds the index of each tree's first leaf, followed by the index one past the last leaf.
    """
    offsets = bounds - bounds[0]
    shape = offsets[-1], 2 + offsets[-2]

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        leaf_ids = router.leaves(feature_matrix(batch.columns[1:]))
        prior_scores = leaf_values.take(leaf_ids[:, : trees.start]).sum(axis=1)
        residuals = batch.column(0).to_numpy() - base_score - prior_scores
        ids_by_tree = np.ascontiguousarray(leaf_ids[:, trees].T) - bounds[0]
        sums = np.zeros(shape)
        for i, (start, stop) in enumerate(zip(offsets, offsets[1:])):
            ids, width = ids_by_tree[i] - start, stop - start
            cooccurrence = np.bincount(
                (ids * start + ids_by_tree[:i]).ravel(), None, width * start
            )
            sums[start:stop, 0] = np.bincount(ids, None, width)
            sums[start:stop, 1] = np.bincount(ids, residuals, width)
            sums[start:stop, 2 : 2 + start] = cooccurrence.reshape(width, start)
        return sums

    return collect_sums(labelled_df, aggregate_batch, shape)
