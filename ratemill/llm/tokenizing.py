"""Cached text tokenization using a vocabulary file from the `tokenizers` library.

The library encodes only about 1 MB/s, so texts are split into chunks at boundaries that no token
can span, and only chunks missing from the worker's cache are tokenized. The token ids are identical
to those from encoding the whole text.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ratemill.llm.ragged import (
    to_binary_array,
    lengths_to_bounds,
    slices_by_size,
    concat_ranges,
)
from ratemill.llm.tasks import cache_per_worker

ID_TYPE = np.dtype("<u4")

# Normalizer and pre-tokenizer configs (byte-level BPE and end-of-word BPE) for which splitting is
# known to be safe. With any other tokenizer, texts are encoded without splitting.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPLITTABLE_CONFIGS = [
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_PRE_TOKENIZER, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
]
_BETWEEN, _BEFORE = 1, 2


def _build_split_table() -> np.ndarray:
    """Build flags for safe splits between or before two bytes, indexed by `256 * second + first`."""
    letters = [value for value in range(128) if chr(value).isalpha()]
    # UTF-8 lead bytes of characters that are guaranteed not to be whitespace.
    non_whitespace = [*letters, *b"0123456789", *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    table = np.zeros((256, 256), np.uint8)
    table[np.ix_(list(b" \n.,!?;:"), letters)] = _BETWEEN
    table[np.ix_(non_whitespace, list(b" "))] = _BEFORE
    table[np.ix_(non_whitespace, list(b"\n"))] = _BEFORE | _BETWEEN
    return table.ravel()


class ChunkEncoder:
    """A tokenizer that caches the token ids of up to `max_chunks` chunks."""

    def __init__(
        self,
        tokenizer_json: str,
        max_chunks: int = 1_000_000,
        max_chunk_bytes: int = 48,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _build_split_table() * _is_splittable(json.loads(tokenizer_json))
        self._max_chunks = max_chunks
        self._max_chunk_bytes = max_chunk_bytes
        self._chunks = pa.array([], pa.binary())
        self._ids = np.empty(
            0, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )
        self._bounds = np.zeros(1, np.int32)

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and text boundaries."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_bounds = lengths_to_bounds([len(text) for text in texts])
        chunk_bounds = self._cut(data, text_bounds)
        chunks = to_binary_array(chunk_bounds, data).dictionary_encode()
        ids, starts, lengths = self._look_up(chunks.dictionary)
        codes = chunks.indices.to_numpy()
        starts, lengths = starts[codes], lengths[codes]
        bounds = lengths_to_bounds(lengths)[np.searchsorted(chunk_bounds, text_bounds)]
        terminated_ids = np.insert(
            ids[concat_ranges(starts, lengths)], bounds[1:], end_id
        )
        return terminated_ids, bounds + np.arange(len(bounds))

    def _cut(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        split_flags = self._cuts.take(data[1:].astype(np.uint16) << 8 | data[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_flags & _BETWEEN
        is_boundary[:-2] |= split_flags >= _BEFORE
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _look_up(
        self, chunks: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of distinct chunks, with each chunk's start offset and length."""
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hit_slots = np.flatnonzero(chunk_indices >= 0)
        is_new = np.ones(len(chunks), bool)
        is_new[chunk_indices[hit_slots]] = False
        cached_lengths = self._bounds[hit_slots + 1] - self._bounds[hit_slots]
        cached_ids = self._ids[concat_ranges(self._bounds[hit_slots], cached_lengths)]
        new_chunks = chunks.filter(is_new)
        new_ids, new_lengths = self._ask_tokenizer(new_chunks)
        self._remember(new_chunks, new_ids, new_lengths)
        order = np.argsort(
            np.concatenate([chunk_indices[hit_slots], np.flatnonzero(is_new)])
        )
        lengths = np.concatenate([cached_lengths, new_lengths])
        return (
            np.concatenate([cached_ids, new_ids]),
            lengths_to_bounds(lengths)[order],
            lengths[order],
        )

    def _ask_tokenizer(self, chunks: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], np.zeros(len(chunks), np.int64)
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        for span in slices_by_size(pc.binary_length(chunks).to_numpy(), 4096):
            encoding = self._tokenizer.encode(
                texts[span], is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            chunk_indices = np.array(encoding.word_ids, np.int64)
            lengths[span] = np.bincount(chunk_indices, minlength=span.stop - span.start)
        return np.array(ids, ID_TYPE), lengths

    def _remember(
        self, chunks: pa.BinaryArray, ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Cache short chunks. When full, evict the newer half, as frequent chunks appear early."""
        is_cacheable = pc.binary_length(chunks).to_numpy() <= self._max_chunk_bytes
        n_retained = (
            len(self._chunks)
            if len(self._chunks) < self._max_chunks
            else self._max_chunks // 2
        )
        end_offset = self._bounds[n_retained]
        self._chunks = pa.concat_arrays(
            [self._chunks[:n_retained], chunks.filter(is_cacheable)]
        )
        new_ids = ids[np.repeat(is_cacheable, lengths)].astype(self._ids.dtype)
        self._ids = np.concatenate([self._ids[:end_offset], new_ids])
        bounds = [
            self._bounds[:n_retained],
            end_offset + lengths_to_bounds(lengths[is_cacheable]),
        ]
        self._bounds = np.concatenate(bounds, dtype=np.int32)


def _is_splittable(config: dict) -> bool:
    added_tokens_safe = all(
        re.fullmatch(r"<\|\w+\|>", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        added_tokens_safe
        and (config["normalizer"], config["pre_tokenizer"]) in _SPLITTABLE_CONFIGS
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to the tokenizer file `name` in `folder` (default: $TOKENIZER_DIR)."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], ChunkEncoder]:
    """Broadcast the vocabulary so that executors do not need a local copy of the file."""
    return cache_per_worker(
        spark, Path(tokenizer_file).read_text(encoding="utf-8"), ChunkEncoder
    )
