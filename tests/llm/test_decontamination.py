import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.llm import decontamination
from ratemill.llm.decontamination import (
    NgramIndex,
    cut_contaminated,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_words,
    prose,
    with_clashing_columns,
)

TEXTS = st.lists(
    st.sampled_from(["a ", "B,", "b\n", "é ", "É-", "_"]), max_size=14
).map("".join)


def brute_force_overlap(text, items, width):
    """Return the contaminated word positions and the ids of the matching benchmark items."""
    words = split_words(text)
    positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return positions, matched_ids


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("all_hashes_collide", [False, True])
@settings(max_examples=150)
@given(st.lists(TEXTS, max_size=5), st.lists(TEXTS, max_size=4))
def test_ngram_index_matches_brute_force(all_hashes_collide, texts, item_texts):
    items = [(str(item_id), text) for item_id, text in enumerate(item_texts)]
    with pytest.MonkeyPatch.context() as patch:
        if all_hashes_collide:
            patch.setattr(decontamination, "MIXER", 0)
        index = NgramIndex(
            [(item_id, text.encode()) for item_id, text in items], width=4
        )
        results = index.scan([text.encode() for text in texts]).to_pylist()
    for text, result in zip(texts, results, strict=True):
        positions = {
            n
            for span in result["spans"]
            for n in range(span["first_word"], span["end_word"])
        }
        assert (positions, set(result["item_ids"])) == brute_force_overlap(
            text, items, 4
        )
        assert result["n_words"] == len(split_words(text))


@pytest.mark.parametrize("index_bytes", [1 << 20, 60])
def test_handles_edge_cases_with_single_and_multiple_scans(spark, index_bytes):
    passage = prose(1, 25)
    tail = passage.split(maxsplit=8)[-1] + " and then some"
    items = [
        (10, passage),
        (9, tail),
        (9, "ONE"),
        (None, "end 1234"),
        (3, None),
        (4, "?!"),
    ]
    contaminated = [
        f"{prose(2, 30_000)} {passage.upper()} and then some",
        " ".join(passage.split()[:9]),
    ]
    texts = [*EDGE_CASE_TEXTS, *contaminated, passage, passage]
    ids = [*range(8), None, 9, 9]
    docs = with_clashing_columns(documents(spark, texts, ids))
    actual = find_contamination(
        docs, make_benchmark(spark, items * 2), index_bytes=index_bytes
    )

    expected = []
    for doc_id, text in zip(ids, texts):
        positions, matched_ids = brute_force_overlap(text, items, 10)
        item_ids = sorted(map(str, matched_ids - {None}))
        expected.append((doc_id, len(split_words(text)), len(positions), item_ids))
    assert_same_rows(actual.drop("spans"), expected)


def test_removes_contaminated_documents_or_spans(spark):
    texts = ["Née: two, THREE four! Stays é. two three", "two four", None]
    docs = with_clashing_columns(documents(spark, texts))
    benchmark = make_benchmark(spark, [(1, "two three four")])
    filtered_df, redacted_df = (
        remove(docs, benchmark, 2) for remove in (drop_contaminated, cut_contaminated)
    )
    assert filtered_df.dtypes == redacted_df.dtypes == docs.dtypes
    clean_rows = [(1, "two four"), (2, None)]
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [(0, "Née: ! Stays é. "), *clean_rows]
    )
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == 3
