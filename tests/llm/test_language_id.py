"""Language identification tests using synthetic languages."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from ratemill.llm.suffix_automaton import SEGMENT_BYTES, build_automaton, count_phrases
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, with_clashing_columns

SYLLABLES = {"aa": "ka ri to mu se", "bb": "ak ir ot um es", "cc": "жи зо ля пу"}


def generate_text(language, seed, num_words=40):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def labelled_frame(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def examples(spark):
    row_counts = {"aa": 400, "bb": 8, "cc": 1}
    rows = [
        (lang, generate_text(lang, seed))
        for lang, count in row_counts.items()
        for seed in range(count)
    ]
    return with_clashing_columns(
        labelled_frame(spark, [*rows, (None, "x"), ("dd", None), ("dd", "12")])
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples)


@settings(max_examples=150)
@given(
    st.text("abé"),
    st.lists(st.text("abéz", max_size=12), max_size=4),
    st.integers(1, 50),
)
def test_phrase_counts_match_greedy_longest_match_parse(sample, texts, repeats):
    def reference_phrase_count(text):
        phrase_count, start = 0, 0
        for pos in range(len(text)):
            if pos % SEGMENT_BYTES == 0 or text[start : pos + 1] not in sample.encode():
                phrase_count, start = phrase_count + 1, pos
        return phrase_count

    texts = [text.encode() * repeats for text in texts]
    counts = count_phrases(texts, [build_automaton(sample.encode())])
    assert counts[:, 0].tolist() == [reference_phrase_count(text) for text in texts]


def test_classifies_unseen_texts_despite_class_imbalance(spark, model):
    labels = [lang for lang in SYLLABLES for _ in range(20)]
    texts = [
        generate_text(lang, 1000 + seed).upper() for seed, lang in enumerate(labels)
    ]
    predictions = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert model.languages == list(SYLLABLES)
    assert [row.lang_pred for row in predictions] == labels
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mixed_text = generate_text("bb", 1, 3000) + " " + generate_text("aa", 2, 30_000)
    texts = [None, "", "12 — 😀 \x00", mixed_text, "жизо", "жизо"]
    ids = [0, 1, 2, None, 4, 4]
    predictions_df = identify_languages(
        with_clashing_columns(documents(spark, texts, ids)), model
    )
    expected = list(
        zip(ids, ["und"] * 3 + ["aa", "cc", "cc"], [False] * 3 + [True] * 3)
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred", predictions_df.score > 0), expected
    )


def test_training_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    examples,
):
    baseline_model, duplicated_model = (
        train_language_model(df, rows_per_language=5)
        for df in (examples, examples.union(examples).repartition(5))
    )
    assert max(baseline_model.sample_bytes) <= 5 * 260
    assert list(map(bytes, baseline_model.automata)) == list(
        map(bytes, duplicated_model.automata)
    )


def test_ties_resolve_to_first_language_in_sort_order(spark):
    tied_model = train_language_model(
        labelled_frame(spark, [("y", "same words"), ("x", "same words")])
    )
    assert identify_languages(documents(spark, ["same"]), tied_model).first()[1:3] == (
        "x",
        0.5,
    )


def test_filter_drops_undetermined_unknown_and_unselected_languages(spark, model):
    texts = [generate_text("aa", 1), generate_text("bb", 9), "漢字" * 9, "7", None]
    docs = with_clashing_columns(documents(spark, texts))

    def get_retained_ids(*args):
        filtered_df = filter_by_language(docs, *args)
        assert filtered_df.dtypes == docs.dtypes
        return sorted(row.doc_id for row in filtered_df.collect())

    assert get_retained_ids(model) == [0, 1]
    assert get_retained_ids(model, ["bb"]) == [1]
    assert get_retained_ids(train_language_model(labelled_frame(spark, []))) == [
        0,
        1,
        2,
    ]
