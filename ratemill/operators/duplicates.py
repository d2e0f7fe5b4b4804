"""Deduplication and record linkage for loans loaded repeatedly under the same or a new id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.operators.components import connected_components
from ratemill.operators.joins import lookup_join, shuffle_join, skew_safe_join
from ratemill.schemas import LOAN_COLUMNS
from ratemill.workspace import materialize

# Match rules: two rows are the same loan if they match on every column of any one rule.
IDENTIFYING_COLUMNS = (
    ("url",),
    ("issue_d", "zip_code", "earliest_cr_line", "installment", "revol_bal"),
)


def audit_duplicates(loans: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Report rows per source, distinct versions and conflicting columns for each duplicated id.

    Duplicates are detected from the id column alone. Each version is then compared with a single
    reference version of its id, which finds the same columns as a full pairwise comparison.
    """
    id_counts = (
        loans.dropna(subset="member_id")
        .groupBy("member_id")
        .agg(
            F.count("*").alias("rows"),
            *[
                F.count_if(F.col("source") == name).alias(f"rows_{position}")
                for position, name in enumerate(sources, start=1)
            ],
        )
    )
    duplicate_ids = materialize(id_counts.filter(F.col("rows") > 1).drop("rows"))
    versions = materialize(
        lookup_join(loans, duplicate_ids, "member_id", "left_semi")
        .select("member_id", _all_values().alias("values"))
        .distinct()
    )
    reference_versions = versions.groupBy("member_id").agg(
        F.min("values").alias("first_values")
    )

    diff_indices = F.transform(
        "values",
        lambda value, i: F.when(~value.eqNullSafe(F.col("first_values")[i]), i),
    )
    column_names = F.split(F.lit(",".join(LOAN_COLUMNS)), ",")
    diff_columns = F.transform(
        F.sort_array(F.collect_set("at")), lambda i: column_names[i]
    )
    conflicts = (
        skew_safe_join(versions, reference_versions, "member_id")
        .select(
            "member_id",
            F.posexplode_outer(F.array_compact(diff_indices)).alias("nth", "at"),
        )
        .groupBy("member_id")
        .agg(
            F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("versions"),
            F.array_join(diff_columns, ",").alias("differing_columns"),
        )
    )
    return shuffle_join(duplicate_ids, conflicts, "member_id")


def deduplicate_by_completeness(loans: DataFrame) -> DataFrame:
    """Keep the most complete row per non-null id, with the id's original row count in `copies`.

    Rows are ranked by fewest nulls, then latest `source`, then greatest column values. Partial
    aggregation deduplicates within each task before the shuffle, so hot keys do not cause skew.
    """
    non_null_count = F.size(F.array_compact(_all_values())).alias("filled")
    candidate = F.struct(
        non_null_count, "source", F.expr(f"struct({', '.join(LOAN_COLUMNS)}) AS loan")
    )
    return (
        loans.dropna(subset="member_id")
        .select("member_id", candidate.alias("candidate"))
        .groupBy("member_id")
        .agg(F.max("candidate").alias("kept"), F.count("*").alias("copies"))
        .select("kept.loan.*", "kept.source", "copies")
    )


def link_duplicate_loans(
    loans: DataFrame, match_rules: Sequence[Sequence[str]] = IDENTIFYING_COLUMNS
) -> DataFrame:
    """Cluster ids of the same loan, adding `loan_key` (minimum id) and `group_size` (id count).

    Ids that share a match key are linked to their minimum id rather than pairwise, so the edge
    count grows only linearly with the row count.
    """
    with_id = loans.dropna(subset="member_id")
    keys = F.array(
        *[_match_key(rule_id, columns) for rule_id, columns in enumerate(match_rules)]
    )
    keyed_ids = with_id.select("member_id", F.explode(keys).alias("mark")).dropna(
        subset="mark"
    )
    shared_keys = (
        keyed_ids.groupBy("mark")
        .agg(F.min("member_id").alias("smallest"), F.max("member_id").alias("largest"))
        .filter(F.col("smallest") != F.col("largest"))
    )
    edges = skew_safe_join(keyed_ids, shared_keys, "mark").select(
        "member_id", "smallest"
    )

    components = materialize(connected_components(edges).toDF("member_id", "loan_key"))
    group_sizes = components.groupBy("loan_key").agg(F.count("*").alias("group_size"))
    groups = skew_safe_join(components, group_sizes, "loan_key")
    return shuffle_join(
        with_id.select("member_id").distinct(), groups, "member_id", "left"
    ).select(
        "member_id",
        F.coalesce("loan_key", "member_id").alias("loan_key"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _all_values() -> Column:
    return F.expr(f"array({', '.join(f'string({name})' for name in LOAN_COLUMNS)})")


def _match_key(rule_id: int, columns: Sequence[str]) -> Column:
    """Build an unambiguous, length-prefixed match key; null if any value is null or empty."""
    parts = [F.lit(f"{rule_id}:")]
    for name in columns:
        parts += [
            F.nullif(F.octet_length(name), F.lit(0)).cast("string"),
            F.lit(":"),
            F.col(name),
        ]
    return F.concat(*parts)
