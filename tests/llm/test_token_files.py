import io
import json
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ratemill.errors import LayoutError
from ratemill.llm.elias_fano import EliasFano
from ratemill.llm.file_sets import FileSet
from ratemill.llm.token_files import (
    TokenPartReader,
    read_token_files,
    write_token_files,
)
from ratemill.llm.tokenizing import ChunkEncoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    decode_token_ids,
    prose,
    with_clashing_columns,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [*"aZs1 \n\t\r.,!'<|é×Σİ́\x1c\x85\xa0 　漢😀", "'ll", "<|endoftext|>", "  "]


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def forgetful_encoder(name):
    return ChunkEncoder(
        Path(tokenizer_path(name)).read_text(), max_chunks=50, max_chunk_bytes=6
    )


def reference_token_ids(text, name=BYTE_LEVEL):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8)
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = forgetful_encoder(name).encode(
        [text.encode() for text in texts], end_id=7
    )
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [[*reference_token_ids(text, name), 7] for text in texts]


def test_unknown_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path(BYTE_LEVEL)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two\nthree"
    config_json = json.dumps(config)
    ids, _ = ChunkEncoder(config_json).encode([text.encode()], end_id=0)
    assert ids[:-1].tolist() == Tokenizer.from_str(config_json).encode(text).ids


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40)).map(sorted),
    st.integers(1, 90),
)
def test_elias_fano_round_trip(values, repeats):
    values = np.repeat(np.array(values, np.uint64), repeats)
    restored = EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))
    assert restored.take(np.arange(len(values))[::-1]).tolist() == values[::-1].tolist()
    with pytest.raises(IndexError):
        restored.take(np.array([len(values)]))


def test_elias_fano_bits_per_value_are_close_to_log2_of_mean_gap():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2048, 100_000))
    assert (
        8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
        < np.log2(1024) + 2.5
    )
    with pytest.raises(ValueError, match="never fall"):
        EliasFano.encode(offsets[::-1])


def test_token_files_round_trip_all_documents_in_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "no id",
        prose(0, 60_000),
        "lowest",
        "highest",
    ]
    ids = [5, 3, -9, 8, 1, 10**12, 2, 4, 4, None, 6, -(2**63), 2**63 - 1]
    docs = with_clashing_columns(documents(spark, texts, ids))
    write_token_files(docs, str(tmp_path), tokenizer_path(BYTE_LEVEL), end_id=0)
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    sorted_docs = sorted(
        zip(ids, texts), key=lambda pair: (pair[0] is not None, pair[0])
    )
    expected = [
        (doc_id, [*reference_token_ids(text), 0]) for doc_id, text in sorted_docs
    ]
    assert [(row.doc_id, decode_token_ids(row.ids)) for row in rows] == expected
    assert [row.n_tokens for row in rows] == [len(tokens) for _, tokens in expected]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]


def test_supports_multiple_parts_large_token_ids_and_random_access(spark, tmp_path):
    texts = [prose(seed, 30) for seed in range(40)]
    output_dir = str(tmp_path / "a b")
    manifest = write_token_files(
        documents(spark, texts),
        output_dir,
        tokenizer_path(BYTE_LEVEL),
        70_000,
        part_tokens=500,
    )
    part_names = [entry.name for entry in manifest.orderBy("number").collect()]
    readers = [
        TokenPartReader(FileSet.at(spark, output_dir), name) for name in part_names
    ]
    expected = [[*reference_token_ids(text), 70_000] for text in texts]
    assert len(readers) > 3
    assert [
        reader[n].tolist() for reader in readers for n in range(len(reader))
    ] == expected
    start_offsets = dict(
        read_token_files(spark, output_dir).select("doc_id", "start").collect()
    )
    assert start_offsets[39] == sum(map(len, expected[:39]))


def test_ignores_files_not_in_manifest_and_detects_truncation(spark, tmp_path):
    def write_sample():
        docs = documents(spark, ["some text"])
        return write_token_files(
            docs, str(tmp_path), tokenizer_path(BYTE_LEVEL), end_id=0
        )

    # Simulate a partial file left by a task attempt whose executor was lost.
    (tmp_path / "0000000000000000-abandoned.ids").write_bytes(b"half")
    part_name = write_sample().first().name
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(AnalysisException, match="exists"):
        write_sample()
    (tmp_path / f"{part_name}.ids").write_bytes(b"ab")
    with pytest.raises(LayoutError, match="shorter"):
        TokenPartReader(FileSet.at(spark, str(tmp_path)), part_name)[0]
