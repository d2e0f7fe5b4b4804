import hashlib
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from ratemill.llm import exact_dedup
from ratemill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns


def brute_force_dedup(ids, texts):
    groups, rows = defaultdict(list), []
    for doc_id, text in zip(ids, texts):
        sort_key = -len(text or ""), doc_id is None, doc_id or 0
        groups[re.sub("[ \t-\r]", "", text or "")].append((sort_key, doc_id))
    for normalized_text, members in groups.items():
        members.sort(key=lambda member: member[0])
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (_, doc_id) in enumerate(members):
            rows.append((doc_id, members[0][1], len(members), rank == 0, digest))
    return rows


@pytest.mark.parametrize("all_hashes_collide", [False, True])
def test_matches_brute_force_when_many_texts_share_blocks(
    spark, monkeypatch, all_hashes_collide
):
    if all_hashes_collide:
        monkeypatch.setattr(
            exact_dedup, "_fingerprint", lambda value: F.xxhash64(value) * 0
        )
    texts = [
        "".join(letters) for size in range(7) for letters in product("aé ", repeat=size)
    ]
    actual = find_exact_duplicates(documents(spark, texts), block_bytes=2)
    assert_same_rows(
        actual.drop("row_key"), brute_force_dedup(range(len(texts)), texts)
    )


def test_handles_edge_cases_ties_and_long_texts(spark):
    long_text = prose(0, 20_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text.replace(" ", "\n"), long_text + "."]
    texts += ["o ne", "o ne", "o\xa0ne", "on e"]
    ids = [*range(7), 8, 7, 7, 20, 20, None, None]
    docs = with_clashing_columns(documents(spark, texts, ids))
    assert_same_rows(
        find_exact_duplicates(docs).drop("row_key"), brute_force_dedup(ids, texts)
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    texts = ["a b", "ab", "c", "c", "d", None, ""]
    ids = [2, 1, 3, 3, 3, None, 9]
    docs = with_clashing_columns(documents(spark, texts, ids))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, "a b"), (3, "c"), (3, "d"), (9, "")],
    )


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    plans, materialize = [], exact_dedup.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    materialize_spy(
        find_exact_duplicates(
            spark.range(9).selectExpr("id doc_id", "repeat('x', id) text"), 4
        )
    )
    assert len(plans) > 3 and not re.search("Python|Pandas|Arrow", "".join(plans))
