import random
from collections import defaultdict
from itertools import accumulate, chain, combinations, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ratemill.llm.bin_search import best_fit_decreasing, improve_packing
from ratemill.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from ratemill.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    decode_token_ids,
    prose,
    with_clashing_columns,
)


def collect_validated_sequences(rows, capacity):
    """Group rows by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity
    return sequences


def test_local_search_uses_fewer_bins_than_best_fit():
    assert len(best_fit_decreasing([3, 3, 2, 2, 2, 2], 7)) == 3
    assert (
        sorted(
            map(sorted, improve_packing(best_fit_decreasing([3, 3, 2, 2, 2, 2], 7), 7))
        )
        == [[2, 2, 3]] * 2
    )
    rng = random.Random(0)
    initial_bins = best_fit_decreasing(
        [rng.randint(200, 450) for _ in range(3000)], 1000
    )
    assert len(improve_packing(initial_bins, 1000)) < 0.97 * len(initial_bins)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_stops_when_no_swap_increases_squared_load(lengths):
    bins = improve_packing([[length] for length in lengths], 30)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        0 < sum(items) <= 30 for items in bins
    )

    def get_subset_sums(items):
        return {
            sum(subset) for size in (0, 1, 2) for subset in combinations(items, size)
        }

    for target_bin, source_bin in permutations(bins, 2):
        gains = {
            added - removed
            for removed in get_subset_sums(target_bin)
            for added in get_subset_sums(source_bin)
        }
        assert sum(target_bin) < sum(source_bin) or not any(
            0 < gain <= 30 - sum(target_bin) for gain in gains
        )


def test_sequences_preserve_all_document_tokens(spark):
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(1, 3000),
        "again",
        "again",
        "no id",
    ]
    ids = [*range(10), 10, 10, None]
    docs = with_clashing_columns(documents(spark, texts, ids))
    packed_df = pack_pieces(
        tokenize_pieces(docs, tokenizer_file, 64, end_id=1), 64, pool_size=100
    )
    rows = packed_df.collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in zip(ids, texts):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        starts = range(0, len(tokens), 64)
        expected += [
            (doc_id, start // 64, start, tokens[start : start + 64]) for start in starts
        ]
    actual = [
        (row.doc_id, row.piece, row.start, decode_token_ids(row.ids)) for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    sequences = collect_validated_sequences(rows, 64)
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_merges_underfilled_sequences_across_pools(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id", "pmod(xxhash64(id), 300) + 1 AS length", "0 offset"
    )
    rows = pack_pieces(pieces_df, 1000, pool_size=200).collect()
    assert sorted(row.id for row in rows) == list(range(6000))
    assert (
        len(collect_validated_sequences(rows, 1000))
        <= sum(row.length for row in rows) / 1000 + 2
    )


def test_identical_rows_over_half_capacity_get_separate_sequences(spark):
    rows = pack_pieces(
        spark.range(500).selectExpr("6L AS length"), 10, pool_size=50
    ).collect()
    assert len(collect_validated_sequences(rows, 10)) == 500


@pytest.mark.parametrize("length", ["0", "11", "NULL"])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(PythonException, match="length from 1 to 10"):
        pack_pieces(spark.sql(f"SELECT bigint({length}) AS length"), 10).collect()


def test_preserves_extra_columns_with_special_characters_in_names(spark):
    pieces_df = spark.createDataFrame(
        [(4, "a", {1: 2}), (6, "b", None)], ["length", "a.b", "c`d"]
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert sorted(row[:3] for row in packed_df.collect()) == [
        (4, "a", {1: 2}),
        (6, "b", None),
    ]
