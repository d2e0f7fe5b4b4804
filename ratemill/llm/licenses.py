"""Detection of licence notices and SPDX tags in a single Aho-Corasick pass, without a shuffle.

Phrases are matched on words: runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from ratemill.llm.license_expressions import (
    LicenseTerms,
    combine_terms,
    evaluate_expression,
    evaluate_identifier,
)
from ratemill.llm.survivors import document_id
from ratemill.llm.tasks import map_texts, cache_per_worker, utf8_bytes
from ratemill.llm.words import PUNCTUATION_SPLIT_TABLE, Words, split_words

# Common licence notice phrases, mapped to their licence labels.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the isc license": "isc",
    "mozilla public license": "mpl",
    "mozilla public license version 2": "mpl-2",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 3": "cc-by",
    "cc by 4": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1": "cc0-1",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "spdx license identifier"
UNREADABLE_TAG_LABEL = "unreadable-tag"

_REST_OF_LINE_PATTERN = re.compile(rb"[ \t:\"']*([^\r\n]*)")
_FINDINGS_SCHEMA = pa.struct(
    {
        "n_words": pa.int64(),
        "places": pa.list_(pa.struct({"word": pa.int64(), "phrase": pa.string()})),
        "labels": pa.list_(pa.string()),
        "expression": pa.string(),
        "score": pa.float64(),
    }
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return `doc_id`, `n_words`, `places`, `labels`, `expression` and `score` for each row.

    `places` lists every matched phrase, including overlaps, with its starting word index. If several
    start at the same word, the longest determines the label. An SPDX tag is followed by an AND, OR
    and WITH expression, which is labelled `unreadable-tag` if malformed. `expression` combines all
    findings with AND, and `score` is its reuse restriction score, from 0 to 1.

    Texts without findings, including null and empty ones, get empty lists, a null expression and
    score 0. Texts are scanned in full. Duplicate rows and rows with null ids are processed normally.
    """
    findings = _detect_licenses(docs.sparkSession, notices)
    return docs.select(document_id(), findings.alias("found")).select(
        "doc_id", "found.*"
    )


def drop_restricted(
    docs: DataFrame, max_score: float = 0.5, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Keep rows whose `scan_licenses` score is at most `max_score`."""
    return docs.where(
        _detect_licenses(docs.sparkSession, notices)["score"] <= max_score
    )


def _detect_licenses(spark: SparkSession, notices: Mapping[str, str]) -> Column:
    get_scanner = cache_per_worker(spark, dict(notices), _LicenseScanner)
    return_type = from_arrow_type(_FINDINGS_SCHEMA).simpleString()
    return map_texts(
        utf8_bytes("text"), lambda texts: get_scanner().scan(texts), return_type
    )


class _LicenseScanner:
    def __init__(self, notices: dict[str, str]):
        self._terms = {
            phrase: evaluate_identifier(label) for phrase, label in notices.items()
        }
        self._automaton = ahocorasick.Automaton()
        phrases = [*notices, SPDX_TAG]
        words = split_words(
            [phrase.encode() for phrase in phrases], PUNCTUATION_SPLIT_TABLE
        )
        for phrase, normalised, n_words in zip(
            phrases, words.single_spaced(), words.counts.tolist()
        ):
            self._automaton.add_word(normalised.decode("latin-1"), (n_words, phrase))
        self._automaton.make_automaton()

    def scan(self, texts: list[bytes]) -> pa.Array:
        words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
        rows = []
        for text_index, (normalised, n_words) in enumerate(
            zip(words.single_spaced(), words.counts.tolist())
        ):
            matches = sorted(self._places(normalised))
            longest_matches = {word_index: phrase for word_index, _, phrase in matches}
            tag_positions = [
                word_index
                for word_index, phrase in longest_matches.items()
                if phrase == SPDX_TAG
            ]
            findings = {
                self._terms[phrase]
                for phrase in longest_matches.values()
                if phrase != SPDX_TAG
            }
            if tag_positions:
                findings.update(
                    _parse_spdx_tags(
                        texts[text_index], words, text_index, tag_positions
                    )
                )
            match_records = [
                {"word": word_index, "phrase": phrase}
                for word_index, _, phrase in matches
            ]
            rows.append(
                {
                    "n_words": n_words,
                    "places": match_records,
                    **_summarize_licenses(findings),
                }
            )
        return pa.array(rows, _FINDINGS_SCHEMA)

    def _places(self, normalised: bytes) -> Iterator[tuple[int, int, str]]:
        """Yield the starting word index, word count and phrase of each match."""
        offset, words_seen = 1, 0
        for end_index, (n_words, phrase) in self._automaton.iter(
            normalised.decode("latin-1")
        ):
            words_seen += normalised.count(b" ", offset, end_index + 1)
            offset = end_index + 1
            yield words_seen - n_words, n_words, phrase


def _parse_spdx_tags(
    text: bytes, words: Words, text_index: int, tag_positions: list[int]
) -> Iterator[LicenseTerms]:
    """Evaluate the original text after each tag, up to the end of the line or the next tag."""
    word_indices = words.bounds[text_index] + np.array(tag_positions)
    starts = words.ends[word_indices + SPDX_TAG.count(" ")] - words.origins[text_index]
    ends = [*(words.starts[word_indices[1:]] - words.origins[text_index]), len(text)]
    for start, end in zip(starts, ends):
        try:
            yield evaluate_expression(
                _REST_OF_LINE_PATTERN.match(text, start, end)[1].decode(
                    errors="replace"
                )
            )
        except ValueError:
            yield evaluate_identifier(UNREADABLE_TAG_LABEL)


def _summarize_licenses(findings: set[LicenseTerms]) -> dict:
    if not findings:
        return {"labels": [], "expression": None, "score": 0.0}
    combined = combine_terms("and", sorted(findings, key=lambda terms: terms.text))
    return {
        "labels": sorted(combined.licenses),
        "expression": combined.text,
        "score": combined.restriction,
    }
