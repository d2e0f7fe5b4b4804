"""Change data capture (CDC) for loans: merges, snapshots, version history and diffs."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.functions.dates import MINUTE, time_bucket, utc_date
from ratemill.functions.text import concat_matching_names
from ratemill.operators.frames import unpivot
from ratemill.operators.joins import lookup_join, shuffle_join
from ratemill.schemas import LOAN_VALUES


def get_latest_changes(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest change per loan and `group_cols`, breaking ties by highest `change_id`.

    Also supports streaming DataFrames.
    """
    change = F.struct("changed_at", "change_id", "is_deleted", *LOAN_VALUES)
    latest = changes.groupBy("member_id", *group_cols).agg(
        F.max(change).alias("winner")
    )
    return latest.select("member_id", *group_cols, "winner.*")


def to_merge_target(loans: DataFrame) -> DataFrame:
    """Project loans to the merge target schema. `change_id` is null until a change is applied."""
    return loans.select(
        "member_id", *LOAN_VALUES, F.lit(None).cast("bigint").alias("change_id")
    )


def apply_changes(target: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to `target`, replacing or removing all rows of each changed id."""
    unchanged = lookup_join(
        target, latest_changes.select("member_id"), "member_id", "left_anti"
    )
    return unchanged.unionByName(
        latest_changes.filter(~F.col("is_deleted")).select(*target.columns)
    )


def classify_change_actions(target: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Classify each change's merge action as `inserted`, `replaced`, `deleted` or `ignored`."""
    matched = lookup_join(
        target, latest_changes.select("member_id"), "member_id", "left_semi"
    )
    existing_ids = (
        matched.select("member_id").distinct().withColumn("is_stored", F.lit(True))
    )
    is_stored = F.col("is_stored").isNotNull()
    is_deleted = F.col("is_deleted")
    action = (
        F.when(is_deleted & is_stored, "deleted")
        .when(is_deleted, "ignored")
        .when(is_stored, "replaced")
        .otherwise("inserted")
    )
    return shuffle_join(latest_changes, existing_ids, "member_id", "left").select(
        "member_id", "change_id", action.alias("action")
    )


def build_daily_snapshots(
    loans: DataFrame,
    changes: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Build end-of-day (UTC) loan snapshots from `start_date` to `end_date`.

    Rows are not repeated per day: each is valid from `first_day` to `last_day`, inclusive. All
    rows of an id that are valid on a given day share the same validity period.
    """
    effective_day = F.greatest(utc_date(F.col("changed_at")), F.lit(start_date))
    dated = changes.withColumn("first_day", effective_day).filter(
        F.col("first_day") <= end_date
    )

    def last_valid_day(next_day: Column) -> Column:
        return F.coalesce(F.date_sub(next_day, 1), F.lit(end_date)).alias("last_day")

    # Changes are deduplicated first, so each window partition has at most one row per day.
    next_change = F.lead("first_day").over(
        Window.partitionBy("member_id").orderBy("first_day")
    )
    changed = (
        get_latest_changes(dated, "first_day")
        .select("*", last_valid_day(next_change))
        .filter(~F.col("is_deleted"))
        .select("member_id", *LOAN_VALUES, "first_day", "last_day")
    )
    first_changes = dated.groupBy("member_id").agg(
        F.min("first_day").alias("changed_on")
    )
    original = lookup_join(loans, first_changes, "member_id", "left").select(
        "member_id",
        *LOAN_VALUES,
        F.lit(start_date),
        last_valid_day(F.col("changed_on"))
    )
    return changed.union(original).filter(F.col("first_day") <= F.col("last_day"))


def versions_as_of(versions: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Filter the output of `build_version_history` to the versions valid at `as_of`."""
    is_expired = (F.col("valid_to") <= as_of).eqNullSafe(True)
    return versions.filter((F.col("valid_from") <= as_of) & ~is_expired)


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each loan, with versions valid in [`valid_from`, `valid_to`).

    A no-op change creates no version, and a delete only closes the current one. Changes per loan
    are unbounded, so consecutive duplicates are first removed within ten-minute buckets. Only the
    first and last remaining changes of each bucket are then compared across buckets.
    """
    changed_at = F.col("changed_at")
    state = F.col("state")
    events = get_latest_changes(
        changes.withColumn("moment", F.unix_micros("changed_at")), "moment"
    ).select(
        "member_id",
        "change_id",
        changed_at,
        time_bucket(changed_at, 10 * MINUTE).alias("slot"),
        F.when(~F.col("is_deleted"), F.struct(*LOAN_VALUES)).alias("state"),
    )

    bucket_window = Window.partitionBy("member_id", "slot").orderBy(changed_at)
    is_first = F.col("opens_slot")
    is_noop = F.col("repeats")
    next_at = F.col("next_at")
    deduped = (
        events.withColumn("opens_slot", F.lag(changed_at).over(bucket_window).isNull())
        .withColumn("repeats", state.eqNullSafe(F.lag(state).over(bucket_window)))
        .filter(is_first | ~is_noop)
        .withColumn("next_at", F.lead(changed_at).over(bucket_window))
    )

    # A bucket's interior changes get their own window partition and pass through unchanged.
    is_interior = ~is_first & next_at.isNotNull()
    window = Window.partitionBy(
        "member_id", F.when(is_interior, F.col("slot"))
    ).orderBy(changed_at.desc())
    later_changes = window.rowsBetween(Window.unboundedPreceding, -1)
    # If a bucket starts with a no-op, its next change closes the version from the previous bucket.
    effective_at = F.when(is_noop, next_at).otherwise(changed_at)
    return (
        deduped.withColumn(
            "repeats", is_first & state.eqNullSafe(F.lead(state).over(window))
        )
        .withColumn(
            "valid_to", F.coalesce(next_at, F.min(effective_at).over(later_changes))
        )
        .filter(~is_noop & state.isNotNull())
        .select(
            "member_id",
            "state.*",
            "change_id",
            changed_at.alias("valid_from"),
            "valid_to",
        )
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, columns: Sequence[str] = LOAN_VALUES
) -> DataFrame:
    """Return the `added`, `removed` and `changed` ids, along with the columns that changed.

    An id may have multiple rows. A column has changed if any of its values for that id, including
    null, appears in only one snapshot.
    """
    string_cols = [F.col(name).cast("string") for name in columns]
    combined = old.select(
        "member_id", *string_cols, F.lit(False).alias("is_new")
    ).union(new.select("member_id", *string_cols, F.lit(True)))
    is_new = F.col("is_new")
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    value_counts = (
        unpivot(
            combined.dropna(subset="member_id"),
            ["member_id", "is_new"],
            columns,
            "name",
        )
        .groupBy("member_id", "name", "value")
        .agg(
            F.count_if(~is_new).alias("old_rows"), F.count_if(is_new).alias("new_rows")
        )
    )
    name = F.col("name")
    is_unmatched = (old_rows == 0) | (new_rows == 0)
    diffs = value_counts.groupBy("member_id").agg(
        concat_matching_names(
            {n: F.bool_or(is_unmatched & (name == n)) for n in columns}
        ).alias("differing"),
        F.sum(F.when(name == columns[0], old_rows)).alias("old_rows"),
        F.sum(F.when(name == columns[0], new_rows)).alias("new_rows"),
    )
    status = (
        F.when(old_rows == 0, "added")
        .when(new_rows == 0, "removed")
        .otherwise("changed")
    )
    return diffs.filter(F.col("differing") != "").select(
        "member_id",
        status.alias("status"),
        F.when(~is_unmatched, F.col("differing")).alias("changed_columns"),
        old_rows,
        new_rows,
    )
