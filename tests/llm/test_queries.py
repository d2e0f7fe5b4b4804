"""Tests for the corpus queries against sample data and empty tables."""

from collections import Counter, defaultdict

import pytest

from ratemill.llm import queries, statements
from tests.helpers import assert_same_rows, to_dicts, run_duckdb
from tests.llm.corpus import split_words

QUERIES_WITH_SQL = {
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
    queries.exact_copies: statements.EXACT_DUPLICATES_SQL,
    queries.near_copies: statements.NEAR_DUPLICATES_SQL,
    queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.packed_sequences,
    queries.document_languages,
    queries.token_file_contents,
    queries.shard_placement,
    queries.license_findings,
    queries.page_texts,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    actual = query(spark, sample_dir)
    expected = run_duckdb(QUERIES_WITH_SQL[query], sample_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_query_runs_on_empty_tables(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir, sample_docs):
    held_out_rows = [
        row
        for row in to_dicts(queries.document_languages(spark, sample_dir))
        if row["held_out"]
    ]
    is_correct = [
        row["lang_pred"] == sample_docs[row["doc_id"]]["lang"] for row in held_out_rows
    ]
    assert len(held_out_rows) == pytest.approx(len(sample_docs) / 4, rel=0.1)
    assert sum(is_correct) >= 0.98 * len(held_out_rows)


def test_slots_are_contiguous_and_rows_move_only_to_new_shard(
    spark, sample_dir, sample_docs
):
    rows = to_dicts(queries.shard_placement(spark, sample_dir))
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        assert row["size"] == len(sample_docs[row["doc_id"]]["text"].encode()) + 1
        assert row["grown_shard"] in (row["shard"], 16)
    assert sorted(slots_by_shard) == list(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert Counter(row["grown_shard"] for row in rows)[16] == pytest.approx(
        len(rows) / 17, rel=0.4
    )


def test_base_phrase_findings_match_brute_force_search(spark, sample_dir, sample_docs):
    label_by_phrase = dict(zip(queries.BASE_PHRASES, ["mit", "apache-2", "cc-by-nc"]))
    rows = to_dicts(queries.license_findings(spark, sample_dir))
    assert len(rows) == len(sample_docs) and any(row["n_base"] for row in rows)
    for row in rows:
        words = split_words(sample_docs[row["doc_id"]]["text"])
        matches = {
            pos: label
            for pos in range(len(words))
            for phrase, label in label_by_phrase.items()
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        }
        expected = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert (
            row["n_words"],
            row["n_base"],
            row["first_word"],
            row["last_word"],
        ) == expected
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(","))
