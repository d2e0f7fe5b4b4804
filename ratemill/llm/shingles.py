"""Compute b-bit MinHash signatures and exact Jaccard similarity for sets of word shingles.

Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer words than the
shingle width has a single shingle of all its words, and a text with no words has none.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from ratemill.llm.ragged import (
    MIXER,
    to_binary_array,
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
    to_struct_array,
)
from ratemill.llm.words import WHITESPACE_SPLIT_TABLE, Words, split_words

SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, signature: binary>"

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def sketch(texts: list[bytes], width: int, symbols: int) -> pa.StructArray:
    """Return the size, 128-bit digest and MinHash signature of each text's shingle set.

    The signature keeps 8 bits from each of `symbols` minimum hashes.
    See Li and König, "b-Bit Minwise Hashing", WWW 2010.
    """
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    word_ids, vocabulary = words.encoded()
    terms = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms)
    )
    hashes, bounds = _fold_shingles(words, word_hashes[word_ids], width, _mix_hashes)
    sets = [_distinct(hashes[start:end]) for start, end in zip(bounds, bounds[1:])]
    sizes = np.array([len(shingles) for shingles in sets], np.int64)

    shingles = np.concatenate([hashes[:0], *sets])
    shingles = (shingles * MIXER >> np.uint64(32)).astype(np.uint32) | 1
    starts = lengths_to_bounds(sizes)[:-1][sizes > 0]
    permuted = np.empty_like(shingles)
    min_hashes = np.zeros((len(texts), symbols), np.uint32)
    for seed in range(symbols):
        np.multiply(
            shingles, np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1), out=permuted
        )
        min_hashes[sizes > 0, seed] = np.minimum.reduceat(permuted, starts)
    signatures = (min_hashes * MIXER >> np.uint64(56)).astype(np.uint8)
    return to_struct_array(
        n_shingles=sizes,
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        signature=to_binary_array(
            np.arange(len(texts) + 1) * symbols, signatures.ravel()
        ),
    )


def similarity_test(
    texts: list[bytes], width: int, threshold: Fraction
) -> PairPredicate:
    """Build a predicate that checks pairs of texts, by index, for Jaccard similarity >= `threshold`.

    The comparison is exact and uses no hashing. Each set is a bitset over the shingles that occur
    in more than one text.
    """
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    shingles, bounds = _fold_shingles(
        words, words.encoded()[0] + 1, width, _encode_pairs
    )
    text_ids, shingle_ids = np.divmod(
        _distinct(parent_indices(bounds) << 32 | shingles), 1 << 32
    )
    sizes = np.bincount(text_ids, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    text_ids = text_ids[is_shared[shingle_ids]]
    bits = np.cumsum(is_shared)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets, (text_ids, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64)
    )

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = np.bitwise_count(bitsets[left] & bitsets[right]).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[left] + sizes[right] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator

    return is_similar


def _fold_shingles(
    words: Words,
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Combine the `values` of each shingle's words. Short texts are padded with zeros first."""
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(values, np.repeat(words.bounds[1:], pad_lengths), 0)
    lengths = words.counts + pad_lengths
    counts = np.maximum(lengths - width + 1, 0)
    starts = concat_ranges(lengths_to_bounds(lengths)[:-1], counts)
    folded = padded[starts]
    for offset in range(1, width):
        folded = combine(folded, padded[offset:][starts])
    return folded, lengths_to_bounds(counts)


def _mix_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(29)) * MIXER + following


def _encode_pairs(numbers: np.ndarray, following: np.ndarray) -> np.ndarray:
    pairs = pa.array(numbers.astype(np.int64) << 32 | following)
    return pairs.dictionary_encode().indices.to_numpy()


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_bounds(values)[:-1]]
