"""Benchmark decontamination: detect and remove benchmark passages in training documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
`width` consecutive words of a benchmark item, or all words of a shorter item. The n-gram hashes are
broadcast, the documents are scanned without a shuffle, and each match is verified word by word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.llm.ragged import (
    MIXER,
    lengths_to_bounds,
    to_list_array,
    parent_indices,
    concat_ranges,
    to_struct_array,
)
from ratemill.llm.survivors import document_id
from ratemill.llm.tasks import map_texts, cache_per_worker, utf8_bytes
from ratemill.llm.words import PUNCTUATION_SPLIT_TABLE, split_words
from ratemill.operators.frames import with_optimizer_barrier
from ratemill.workspace import materialize, unique_name

NGRAM_WORDS = 10
MAX_INDEX_BYTES = 8 << 20

Item = tuple[str | None, bytes]

_HITS_SCHEMA = """struct<
    n_words: long,
    spans: array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>,
    item_ids: array<string>
>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_WORDS,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, matched `spans` and sorted, distinct `item_ids` per row.

    `benchmark` must have `item_id` and `text` columns. At most `index_bytes` of it, plus one item,
    are broadcast at a time; a larger benchmark takes several scans and yields the same matches.

    Null and empty texts have no words in either input. An item with a null id still matches but is
    omitted from `item_ids`. Rows are evaluated independently, even if duplicated or missing an id.
    """
    hits = F.col("hits")
    scanned = _scan(
        docs.select(document_id(), "text"), "hits", benchmark, width, index_bytes
    )
    return scanned.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        _count_covered_words(hits["spans"]).alias("n_hit"),
        hits["spans"].alias("spans"),
        F.array_sort(F.array_distinct(F.array_compact(hits["item_ids"]))).alias(
            "item_ids"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_WORDS,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the rows with no `find_contamination` matches, including null and empty texts."""
    hits_col = unique_name("hits")
    scanned = _scan(docs, hits_col, benchmark, width, index_bytes)
    return scanned.filter(F.size(F.col(hits_col)["spans"]) == 0).drop(hits_col)


def cut_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_WORDS,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return all rows with matched spans removed from `text`. Clean or null texts are unchanged."""

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    hits_col = unique_name("hits")
    spans = F.col(hits_col)["spans"]
    cleaned_text = F.arrow_udf(remove_batch_spans, "binary")(
        F.when(F.size(spans) > 0, utf8_bytes("text")), spans
    )
    scanned = _scan(docs, hits_col, benchmark, width, index_bytes)
    return scanned.withColumn(
        "text", F.coalesce(cleaned_text.cast("string"), "text")
    ).drop(hits_col)


def _scan(
    docs: DataFrame, name: str, benchmark: DataFrame, width: int, max_bytes: int
) -> DataFrame:
    """Add the column `name` with the combined matches from all benchmark batches."""
    for batch_idx, items in enumerate(_iter_benchmark_batches(benchmark, max_bytes)):
        get_index = cache_per_worker(
            docs.sparkSession, items, lambda batch: NgramIndex(batch, width)
        )
        hits = map_texts(
            utf8_bytes("text"),
            lambda texts, get_index=get_index: get_index().scan(texts),
            _HITS_SCHEMA,
        )
        if batch_idx:
            # Materialize the previous scan so a worker holds only one index in memory at a time.
            docs = materialize(docs)
            previous_hits = F.col(name)
            hits = F.struct(
                previous_hits["n_words"].alias("n_words"),
                F.array_sort(F.concat(previous_hits["spans"], hits["spans"])).alias(
                    "spans"
                ),
                F.concat(previous_hits["item_ids"], hits["item_ids"]).alias("item_ids"),
            )
        docs = with_optimizer_barrier(docs, name, hits)
    return docs


def _iter_benchmark_batches(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[Item]]:
    """Yield the distinct items in size-limited batches. Always yields at least one batch."""
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes("text")
    ).distinct()
    batch, batch_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        if batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((item_id, bytes(text)))
        batch_bytes += len(text) + len(item_id or "")
    yield batch


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. `spans` must be sorted."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end_word"])
        newly_covered = max_end - F.greatest(acc["reach"], span["first_word"])
        return F.struct(
            (acc["words"] + newly_covered).alias("words"), max_end.alias("reach")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("reach")), add_span
    )["words"]


def _remove_spans(text: bytes | None, spans: list[dict]) -> bytes | None:
    if text is None:
        return None
    segments, offset = [], 0
    for span in spans:
        segments.append(text[offset : span["first_byte"]])
        offset = max(offset, span["end_byte"])
    return b"".join([*segments, text[offset:]])


class NgramIndex:
    """Hash-based inverted index from distinct n-grams to the benchmark items that contain them.

    Word ids are 1-based indices into the benchmark vocabulary; 0 is out-of-vocabulary or padding.
    """

    def __init__(self, items: list[Item], width: int):
        words = split_words([text for _, text in items], PUNCTUATION_SPLIT_TABLE)
        codes, self._vocabulary = words.encoded()
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.string())

        ngram_counts = np.where(
            words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
        )
        item_idx = parent_indices(lengths_to_bounds(ngram_counts))
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        lengths = np.minimum(words.counts, width)[item_idx]
        ngrams = np.zeros((len(item_idx), width), np.int32)
        for offset in range(width):
            ngrams[offset < lengths, offset] = (
                codes[starts[offset < lengths] + offset] + 1
            )
        rows = ngrams.view(f"V{4 * width}").ravel()
        _, unique_idx, inverse = np.unique(rows, return_index=True, return_inverse=True)
        self._windows = ngrams[unique_idx]
        self._lengths = lengths[unique_idx]
        self._holders = item_idx[np.argsort(inverse, kind="stable")]
        self._holder_bounds = lengths_to_bounds(np.bincount(inverse))

        hashes = np.zeros(len(unique_idx), np.uint64)
        for offset, column in enumerate(self._windows.T):
            hashes = np.where(
                offset < self._lengths,
                _extend_hashes(hashes, column.astype("u8")),
                hashes,
            )
        self._by_hash = np.argsort(hashes)
        self._hashes = hashes[self._by_hash]
        prefix_bits = len(hashes).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[hashes >> self._shift] = True
        self._sizes = set(np.unique(lengths).tolist())

    def scan(self, texts: list[bytes]) -> pa.StructArray:
        words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
        codes, vocabulary = words.encoded()
        word_ids = (
            pc.index_in(vocabulary, self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        starts, ngram_idx = self._occurrences(
            word_ids.astype(np.uint64)[codes], words.bounds
        )
        doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
        doc_range = np.arange(len(texts) + 1)

        # Merge overlapping or adjacent matches within a document into a single span.
        max_ends = np.maximum.accumulate(starts + self._lengths[ngram_idx])
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        span_starts = starts[is_new_span]
        span_ends = max_ends[np.roll(is_new_span, -1)]
        span_docs = doc_idx[is_new_span]
        spans = to_struct_array(
            first_word=span_starts - words.bounds[span_docs],
            end_word=span_ends - words.bounds[span_docs],
            first_byte=words.starts[span_starts] - words.origins[span_docs],
            end_byte=words.ends[span_ends - 1] - words.origins[span_docs],
        )

        doc_idx, ngram_idx = _distinct_pairs(doc_idx, ngram_idx)
        item_counts = (
            self._holder_bounds[ngram_idx + 1] - self._holder_bounds[ngram_idx]
        )
        item_idx = self._holders[
            concat_ranges(self._holder_bounds[ngram_idx], item_counts)
        ]
        doc_idx, item_idx = _distinct_pairs(np.repeat(doc_idx, item_counts), item_idx)
        return to_struct_array(
            n_words=words.counts,
            spans=to_list_array(np.searchsorted(span_docs, doc_range), spans),
            item_ids=to_list_array(
                np.searchsorted(doc_idx, doc_range), self._item_ids.take(item_idx)
            ),
        )

    def _occurrences(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offset and n-gram index of each verified match, sorted by offset."""
        matches = [np.empty((2, 0), np.int64)]
        hashes = np.zeros(len(word_ids) + 1, np.uint64)
        for size in range(1, max(self._sizes, default=0) + 1):
            hashes = _extend_hashes(hashes[:-1], word_ids[size - 1 :])
            if size not in self._sizes:
                continue
            starts = np.flatnonzero(
                self._present[(hashes >> self._shift).view(np.int64)]
            )
            low, high = (
                self._hashes.searchsorted(hashes[starts], side)
                for side in ("left", "right")
            )
            starts, ngram_idx = (
                np.repeat(starts, high - low),
                self._by_hash[concat_ranges(low, high - low)],
            )
            is_match = self._lengths[ngram_idx] == size
            is_match &= (
                starts + size <= bounds[np.searchsorted(bounds, starts, "right")]
            )
            for offset in range(size):
                is_match &= (
                    word_ids[starts + offset] == self._windows[ngram_idx, offset]
                )
            matches.append(np.stack([starts[is_match], ngram_idx[is_match]]))
        starts, ngram_idx = np.concatenate(matches, axis=1)
        order = np.argsort(starts, kind="stable")
        return starts[order], ngram_idx[order]


def _extend_hashes(hashes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return (hashes + ~word_ids) * MIXER


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
