"""Exact per-feature Shapley values for every prediction.

Excluded features are marginalized using training cover, as in Lundberg et al., "Consistent
Individualized Feature Attribution for Tree Ensembles", 2018. A leaf's value function is then a
product of one factor per feature, and its Shapley values are integrals of polynomials (Owen,
"Multilinear Extensions of Games", 1972), which Gauss-Legendre quadrature evaluates exactly.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.models.ensemble import Ensemble, Split
from ratemill.models.routing import LeafBoxes, feature_matrix
from ratemill.models.scoring import model_inputs, make_rate_predictor
from ratemill.schemas import FEATURES

CONTRIBUTION_COLUMNS = tuple(f"from_{name}" for name in FEATURES)


def explain(features_df: DataFrame, model: Ensemble) -> DataFrame:
    """Add `pred_int_rate` and its breakdown into `base_value` and `from_<feature>` columns."""
    trees = [_TreeCoverFractions(replace(model, trees=(root,))) for root in model.trees]
    base_value = model.base_score + sum(tree.expected_value for tree in trees)

    @F.arrow_udf(", ".join(f"{name} double" for name in CONTRIBUTION_COLUMNS))
    def compute_contributions(*columns: pa.Array) -> pa.Array:
        rows = feature_matrix(columns)
        totals = np.zeros(rows.T.shape)
        for tree in trees:
            tree.add_contributions(rows, totals)
        return pa.StructArray.from_arrays(list(totals), CONTRIBUTION_COLUMNS)

    inputs = model_inputs(features_df)
    explained_df = features_df.select(
        "*",
        make_rate_predictor(model)(inputs).alias("pred_int_rate"),
        F.lit(float(base_value)).alias("base_value"),
        compute_contributions(*inputs.values()).alias("parts"),
    )
    return explained_df.select(*explained_df.columns[:-1], "parts.*")


class _TreeCoverFractions:
    """The fraction of one tree's training cover that each feature's splits route to each leaf."""

    def __init__(self, tree: Ensemble):
        self._boxes = LeafBoxes.of(tree)
        self._columns = np.flatnonzero(self._boxes.tested.any(axis=0))
        fractions = np.ones(self._boxes.low.shape)
        for leaf_no, (_, _, path) in enumerate(tree.paths()):
            for split, is_yes in path:
                fractions[leaf_no, FEATURES.index(split.feature)] *= _cover_fraction(
                    split, is_yes
                )
        self._shares = fractions.T[self._columns, None, :]
        self.expected_value = fractions.prod(axis=1) @ self._boxes.value
        nodes, weights = np.polynomial.legendre.leggauss(len(self._columns) // 2 + 1)
        self._quadrature = list(zip((nodes + 1) / 2, weights / 2))

    def add_contributions(self, rows: np.ndarray, totals: np.ndarray) -> None:
        """Add this tree's Shapley values in place to `totals`, which has shape (features, rows)."""
        if not len(self._columns):
            return
        _, unique_idx, inverse = np.unique(
            self._cells(rows), return_index=True, return_inverse=True
        )
        on_path = np.stack(
            [self._boxes.admits(i, rows[unique_idx, i]) for i in self._columns]
        )
        delta = on_path - self._shares
        shap_values = np.zeros(delta.shape[:2])
        for inclusion_prob, weight in self._quadrature:
            factors = self._shares + inclusion_prob * delta
            product_of_others = factors.prod(axis=0) / np.where(
                factors == 0, 1, factors
            )
            shap_values += weight * (delta * product_of_others) @ self._boxes.value
        for column, group_values in zip(self._columns, shap_values):
            totals[column] += group_values.take(inverse)

    def _cells(self, rows: np.ndarray) -> np.ndarray:
        """Return a group id per row, shared by rows on the same side of every split in the tree."""
        group_ids = np.zeros(len(rows), np.int64)
        cardinality = 1
        for column in self._columns:
            if cardinality > 2**32:
                group_ids = np.unique(group_ids, return_inverse=True)[1]
                cardinality = len(rows)
            edges = self._boxes.interval_starts(column)
            group_ids = group_ids * len(edges) + edges[1:].searchsorted(
                rows[:, column], "right"
            )
            cardinality *= len(edges)
        return group_ids.astype(np.min_scalar_type(cardinality))


def _cover_fraction(split: Split, is_yes: bool) -> float:
    """Return a branch's fraction of training cover, or 0.5 if a cover is missing or both are 0."""
    covers = split.no.cover, split.yes.cover
    return 0.5 if None in covers or not sum(covers) else covers[is_yes] / sum(covers)
