"""Consolidate per-source loan tables into the foundation table that all runs read."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ratemill.errors import TargetError
from ratemill.operators.duplicates import deduplicate_by_completeness
from ratemill.operators.frames import union_all
from ratemill.operators.validation import with_broken_rules
from ratemill.sources.warehouse import Warehouse, WriteMode

log = logging.getLogger(__name__)


def consolidate(
    warehouse: Warehouse, sources: Sequence[str], target: str, mode: WriteMode | str
) -> str:
    """Union the `sources` tables into `target` and return its fully qualified name.

    Overwriting drops the old table and its schema, but only after the new one is fully written.
    """
    if target.lower() in map(str.lower, sources):
        raise TargetError(
            f"{target} is one of the sources and cannot also be the target"
        )
    warehouse.write(union_all(map(warehouse.read, sources)), target, mode)
    log.info(
        "consolidated %d sources into %s", len(sources), warehouse.qualified(target)
    )
    return warehouse.qualified(target)


def consolidate_and_deduplicate(
    loans: DataFrame, warehouse: Warehouse, target: str, null_key_table: str
) -> None:
    """Write the most complete row per ID to `target`, and null-ID rows to `null_key_table`."""
    warehouse.overwrite(deduplicate_by_completeness(loans), target)
    warehouse.overwrite(loans.filter(F.col("member_id").isNull()), null_key_table)


def validate_loans(
    loans: DataFrame, warehouse: Warehouse, valid_table: str, quarantine_table: str
) -> list[Row]:
    """Validate loans for scoring and quarantine failures; return counts per source and rule."""
    validated = with_broken_rules(loans)
    is_valid = F.col("broken_rules") == ""
    warehouse.overwrite(validated.filter(is_valid).drop("broken_rules"), valid_table)
    warehouse.overwrite(validated.filter(~is_valid), quarantine_table)
    rule = F.explode(F.split("broken_rules", ",")).alias("rule")
    violations = warehouse.read(quarantine_table).select("source", rule)
    return sorted(violations.groupBy("source", "rule").count().collect())
