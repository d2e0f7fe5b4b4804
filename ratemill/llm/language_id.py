"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Inf. Theory, 1993).

Each text is greedily parsed into the longest phrases found in each language's training sample. The
phrase count times the bits needed to reference a phrase in that sample estimates the cross-entropy.
The language with the lowest estimate is predicted. Case, digits and ASCII punctuation are ignored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.llm.ragged import to_struct_array
from ratemill.llm.suffix_automaton import build_automaton, count_phrases
from ratemill.llm.survivors import document_id
from ratemill.llm.tasks import map_texts, utf8_bytes
from ratemill.llm.words import PUNCTUATION_DIGIT_SPLIT_TABLE, split_words
from ratemill.operators.frames import with_optimizer_barrier
from ratemill.operators.joins import lookup_join
from ratemill.workspace import materialize, unique_name

UNDETERMINED = "und"

_EXCERPT_CHARS = 256
# Bits to encode a phrase's length in addition to its offset. Prevents a bias towards tiny samples.
_LENGTH_BITS = 8


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton and training sample size for each of the sorted `languages`."""

    languages: list[str]
    automata: list[np.ndarray]
    sample_bytes: list[int]


def train_language_model(
    labelled: DataFrame, rows_per_language: int = 512, max_rows: int = 16_384
) -> LanguageModel:
    """Train on rows with a non-null `lang` and at least one letter in `text`.

    Samples one 256-character excerpt from each of at most `rows_per_language` distinct texts per
    language, or fewer if the total would exceed `max_rows`. This also limits the size of the model,
    which is broadcast. Sampling is based on text hashes, so it is unaffected by partitioning and
    by duplicate texts.
    """
    text = F.col("text").cast("string")
    valid_rows = labelled.filter(
        F.col("lang").isNotNull() & text.rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string"), text.alias("text"), F.xxhash64(text).alias("draw")
    )
    text_hashes = materialize(valid_rows.select("lang", "draw").distinct())
    language_counts = materialize(text_hashes.groupBy("lang").count())
    quota = max(1, min(rows_per_language, max_rows // max(1, language_counts.count())))
    # Oversample by hash before ranking, so that no task has to sort all texts of a language.
    scaled_hash = F.col("draw") / 2.0**64 + 0.5
    sampled_hashes = materialize(
        lookup_join(text_hashes, language_counts, "lang")
        .filter(scaled_hash * F.col("count") <= 2 * quota + 32)
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= quota)
        .select("lang", "draw")
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1))) + 1
    )
    excerpt = F.substring("text", start.cast("int"), _EXCERPT_CHARS).cast("binary")
    model_table = (
        lookup_join(valid_rows, sampled_hashes, ["draw", "lang"], "left_semi")
        .select("lang", "draw", excerpt.alias("text"))
        .distinct()
        .groupBy("lang")
        .applyInArrow(
            _train_single_language,
            "lang string, automaton array<long>, sample_bytes long",
        )
        .toArrow()
        .sort_by("lang")
    )
    automata = [
        _downcast_cells(cells.values.to_numpy()) for cells in model_table["automaton"]
    ]
    return LanguageModel(
        model_table["lang"].to_pylist(),
        automata,
        model_table["sample_bytes"].to_pylist(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `match_length` per row, using only its full text.

    `score` is the prediction confidence, from 0 to 1: each additional phrase a language requires
    divides its odds by e. `match_length` is the predicted language's mean phrase length in bytes;
    a value near 1 means no known language matches. Ties go to the first language in sorted order.

    Null texts and texts without letters get `und`, with score and match length 0. If the model has
    no languages, other texts also get `und`, with score 0 and a null match length. Duplicate rows
    and rows with null ids are processed normally.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.select(document_id(), prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    min_match_length: float = 1.5,
) -> DataFrame:
    """Keep rows with a confident language prediction, optionally restricted to `languages`.

    Null, empty and letterless texts are always dropped. A model with no languages keeps the rest.
    """
    prediction_name = unique_name("language")
    prediction = F.col(prediction_name)
    is_confident = (prediction["score"] >= min_score) & (
        prediction["match_length"] >= min_match_length
    )
    is_allowed = prediction["lang_pred"].isin(
        model.languages if languages is None else languages
    )
    scored_docs = with_optimizer_barrier(
        docs, prediction_name, _predict_language(docs.sparkSession, model)
    )
    return scored_docs.filter(
        (is_confident & is_allowed) | prediction["match_length"].isNull()
    ).drop(prediction_name)


def _train_single_language(excerpts: pa.Table) -> pa.Table:
    texts = excerpts.sort_by([("draw", "ascending"), ("text", "ascending")])[
        "text"
    ].to_pylist()
    sample = b"".join(_normalise_texts(texts))
    model_columns = {
        "automaton": [build_automaton(sample)],
        "sample_bytes": [len(sample)],
    }
    return pa.table({"lang": excerpts["lang"][:1], **model_columns})


def _downcast_cells(cells: np.ndarray) -> np.ndarray:
    return cells.astype(np.int32) if len(cells) < 1 << 23 else cells


def _normalise_texts(texts: list[bytes]) -> list[bytes]:
    """Normalise texts to lowercase, single-spaced words. Texts without letters become empty."""
    decoded = (text.decode(errors="replace") for text in texts)
    lowercased = [
        text.lower().encode() if any(map(str.isalpha, text)) else b""
        for text in decoded
    ]
    normalised = split_words(lowercased, PUNCTUATION_DIGIT_SPLIT_TABLE).single_spaced()
    return [words if text else b"" for words, text in zip(normalised, lowercased)]


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    automata = spark.sparkContext.broadcast(model.automata)
    labels = pa.array([*model.languages, UNDETERMINED])
    phrase_bits = np.log2(np.array(model.sample_bytes) + 1) + _LENGTH_BITS

    def predict_batch(texts: list[bytes]) -> pa.Array:
        texts = _normalise_texts(texts)
        text_lengths = np.array([len(text) for text in texts])
        label_indices = np.full(len(texts), len(labels) - 1)
        score = np.zeros(len(texts))
        match_length = pa.array(score, mask=text_lengths > 0)
        if automata.value:
            phrase_counts = count_phrases(texts, automata.value)
            costs = phrase_counts * phrase_bits / phrase_bits.mean()
            best_indices = (np.arange(len(texts)), costs.argmin(axis=1))
            label_indices = np.where(text_lengths > 0, best_indices[1], label_indices)
            score = (text_lengths > 0) / np.exp(
                costs[best_indices][:, None] - costs
            ).sum(axis=1)
            match_length = text_lengths / np.maximum(phrase_counts[best_indices], 1)
        return to_struct_array(
            lang_pred=labels.take(label_indices), score=score, match_length=match_length
        )

    return_type = "struct<lang_pred: string, score: double, match_length: double>"
    return map_texts(utf8_bytes("text"), predict_batch, return_type)
