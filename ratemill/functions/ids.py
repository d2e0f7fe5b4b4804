"""Deterministic ID generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(key: Column) -> Column:
    """Return a deterministic name-based UUID (version 8) from the SHA-256 hash of `key`."""
    return F.regexp_replace(
        F.sha2(key, 256), r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", r"$1-$2-8$3-8$4-$5"
    )
