"""Vectorized word splitting for batches of UTF-8 texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ratemill.llm.ragged import to_binary_array, lengths_to_bounds

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]

# Translation tables for `split_words` that lowercase A-Z and map every separator to a space.
WHITESPACE_SPLIT_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
PUNCTUATION_SPLIT_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)
PUNCTUATION_DIGIT_SPLIT_TABLE = bytes(
    _SPACE if chr(value) in "0123456789" else value for value in PUNCTUATION_SPLIT_TABLE
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a shared buffer.

    `joined` holds all texts after byte translation, with text `i` starting at `origins[i]`. Its
    word indices are `bounds[i]:bounds[i + 1]`, and word `w` is `joined[starts[w]:ends[w]]`.
    """

    joined: bytes
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def encoded(self) -> tuple[np.ndarray, pa.BinaryArray]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        word_bytes = np.frombuffer(self.joined.translate(None, b" "), np.uint8)
        dict_array = to_binary_array(
            lengths_to_bounds(self.ends - self.starts), word_bytes
        ).dictionary_encode()
        return dict_array.indices.to_numpy(), dict_array.dictionary

    def single_spaced(self) -> list[bytes]:
        """Return each text with a single space before, between and after its words."""
        data = np.frombuffer(self.joined, np.uint8)
        keep_mask = data != _SPACE
        keep_mask[0] = keep_mask[self.ends] = True
        normalized = data[keep_mask].tobytes()
        offsets = lengths_to_bounds(self.ends - self.starts + 1)[self.bounds].tolist()
        return [normalized[start : end + 1] for start, end in zip(offsets, offsets[1:])]


def split_words(texts: list[bytes], split_table: bytes) -> Words:
    joined = b" ".join([b"", *texts, b""]).translate(split_table)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_offsets = lengths_to_bounds([len(text) + 1 for text in texts]) + 1
    return Words(
        joined, text_offsets, np.searchsorted(starts, text_offsets), starts, ends
    )
