"""Apply the change data capture (CDC) feed to stored loans and predictions.

The input feed must include the latest change for every loan it references. The jobs are
idempotent: rerunning with the same feed changes nothing.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.models.ensemble import Ensemble
from ratemill.models.scoring import score
from ratemill.operators.changes import (
    apply_changes,
    classify_change_actions,
    get_latest_changes,
)
from ratemill.operators.features import build_features, compute_row_features
from ratemill.operators.joins import lookup_join
from ratemill.schemas import FEATURE_KEY
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import cached

log = logging.getLogger(__name__)


def merge_changes(
    changes: DataFrame, warehouse: Warehouse, table: str
) -> dict[str, int]:
    """Merge the feed into a loan table; return counts of inserted, replaced and deleted IDs."""
    existing = warehouse.read(table)
    with cached(get_latest_changes(changes)) as latest_changes:
        action_counts = dict(
            classify_change_actions(existing, latest_changes)
            .groupBy("action")
            .count()
            .collect()
        )
        warehouse.overwrite(apply_changes(existing, latest_changes), table)
    log.info("merged changes into %s: %s", warehouse.qualified(table), action_counts)
    return action_counts


def store_predictions(
    loans: DataFrame, model: Ensemble, warehouse: Warehouse, table: str
) -> None:
    """Score all loans and write a table that `rescore_changes` can update incrementally."""
    scored = score(build_features(loans), model).withColumn("rescored", F.lit(False))
    warehouse.overwrite(scored.select(*FEATURE_KEY, "pred_int_rate", "rescored"), table)


def rescore_changes(
    changes: DataFrame, model: Ensemble, warehouse: Warehouse, table: str
) -> None:
    """Score only inserted and updated loans, and drop the predictions for deleted ones."""
    existing = warehouse.read(table)
    upserts = get_latest_changes(changes).filter(~F.col("is_deleted"))
    features = compute_row_features(
        upserts.withColumnRenamed("member_id", "uuid"), "uuid"
    )
    rescored = (
        score(features, model)
        .withColumn("rescored", F.lit(True))
        .select(*existing.columns)
    )
    changed_ids = changes.select(F.col("member_id").alias("uuid")).distinct()
    unchanged = lookup_join(existing, changed_ids, "uuid", "left_anti")
    warehouse.overwrite(unchanged.union(rescored), table)
