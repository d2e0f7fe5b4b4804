"""Train tree ensembles with MLlib and convert them to the format used by the scoring jobs.

A random forest trains all its trees in parallel, so it needs one pass over the data per depth
level. Boosting would need one pass per level of every tree.
"""

import logging
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.models.ensemble import Ensemble, Leaf, Node, Split
from ratemill.models.scoring import model_inputs
from ratemill.schemas import FEATURES
from ratemill.workspace import materialize, temporary_folder

log = logging.getLogger(__name__)

# MLlib does not support missing values, so nulls become the lowest float and take the `yes` branch.
_NULL_SENTINEL = float(np.finfo(np.float32).min)


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 16
    max_depth: int = 8
    min_leaf_rows: int = 8
    features_per_split: int = 12
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Trained trees, each stored as a mapping from node id to MLlib node data."""

    trees: tuple[dict[int, dict], ...]

    def ensemble(
        self, trees: int | None = None, max_depth: int | None = None
    ) -> Ensemble:
        """Convert the forest to an `Ensemble`, optionally limiting tree count and depth."""
        selected_trees = self.trees[:trees]

        def convert_node(nodes: dict[int, dict], nodeid: int, depth: int) -> Node:
            node = nodes[nodeid]
            cover = node["impurityStats"][0]
            if node["leftChild"] < 0 or depth == max_depth:
                return Leaf(nodeid, cover, node["prediction"] / len(selected_trees))
            yes = convert_node(nodes, node["leftChild"], depth + 1)
            no = convert_node(nodes, node["rightChild"], depth + 1)
            feature = FEATURES[node["split"]["featureIndex"]]
            condition = _next_float32_above(
                node["split"]["leftCategoriesOrThreshold"][0]
            )
            return Split(
                nodeid, cover, feature, condition, yes, no, missing_goes_yes=True
            )

        return Ensemble(
            0.0, tuple(convert_node(nodes, 0, 0) for nodes in selected_trees)
        )

    def gains(self) -> Counter:
        """Return the total split gain (reduction in squared error) for each feature."""
        gains = Counter()
        for node in (node for nodes in self.trees for node in nodes.values()):
            if node["leftChild"] >= 0:
                feature = FEATURES[node["split"]["featureIndex"]]
                gains[feature] += node["gain"] * node["impurityStats"][0]
        return gains


def aggregate_training_examples(
    examples: DataFrame, label_col: str, *group_cols: str
) -> DataFrame:
    """Drop unlabelled examples and aggregate those with identical features into one weighted row.

    This is lossless because a tree needs only the count and label sum on each side of a split.
    Rows are also grouped by `group_cols`, so that multiple fits can each select their own subset.
    """
    inputs = model_inputs(examples)
    feature_cols = [
        F.coalesce(value, F.lit(_NULL_SENTINEL).cast("float")).alias(name)
        for name, value in inputs.items()
    ]
    return materialize(
        examples.dropna(subset=label_col)
        .groupBy(*group_cols, *feature_cols)
        .agg(
            F.avg(F.col(label_col).cast("double")).alias("label"),
            F.count("*").alias("weight"),
        )
        .sortWithinPartitions(*group_cols, *FEATURES)
    )


def fit_forest(weighted_examples: DataFrame, settings: ForestSettings) -> Forest:
    """Fit a random forest on the output of `aggregate_training_examples`.

    For a boolean label, the model predicts its probability. Bootstrapping is disabled, so every
    tree trains on all rows and trees differ only in the features sampled at each split.
    """
    spark = weighted_examples.sparkSession
    example_count = weighted_examples.agg(F.sum("weight")).first()[0]
    if not example_count:
        log.warning(
            "there is no labelled example; the model has no trees and predicts 0"
        )
        return Forest(())

    train_df = weighted_examples.select(
        array_to_vector(F.array(*FEATURES)), "label", "weight"
    )
    model = RandomForestRegressor(
        weightCol="weight",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minWeightFractionPerNode=min(settings.min_leaf_rows / example_count, 0.49),
        featureSubsetStrategy=str(settings.features_per_split),
        bootstrap=False,
        maxBins=48,
        seed=settings.seed,
    ).fit(train_df.toDF("features", "label", "weight"))

    # MLlib only exposes the nodes publicly via the saved model. The settings bound the node count.
    with temporary_folder(spark, "forest") as folder:
        model.save(f"{folder.location}/saved")
        nodes = (
            spark.read.parquet(f"{folder.location}/saved/data").toArrow().to_pylist()
        )
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["treeID"]][node["nodeData"]["id"]] = node["nodeData"]
    return Forest(tuple(trees[tree_id] for tree_id in sorted(trees)))


def _next_float32_above(threshold: float) -> float:
    """Return c such that `x < c` is equivalent to `x <= threshold` for every float32 x."""
    nearest = np.float32(threshold)
    return float(
        nearest if float(nearest) > threshold else np.nextafter(nearest, np.inf)
    )
