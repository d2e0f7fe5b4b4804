"""A random-access binary format for tokenized corpora that avoids a 64-bit offset table.

A corpus is a folder of parts plus a `manifest` that lists them by `number`. Each part has two files:

- `NAME.ids`: the concatenated token ids of its documents, as little-endian uint16 if the
  vocabulary fits and uint32 otherwise. A trainer can memory-map it directly.
- `NAME.index`: a header followed by two Elias-Fano sequences: the document offsets, and the delta
  of each `doc_id` from the first.
"""

import io
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratemill.errors import LayoutError
from ratemill.llm.elias_fano import EliasFano
from ratemill.llm.file_sets import FileSet, read_manifest_entries
from ratemill.llm.ragged import to_binary_array, lengths_to_bounds, slices_by_size
from ratemill.llm.survivors import document_id
from ratemill.llm.tasks import CHUNK_BYTES, iter_text_slices, utf8_bytes
from ratemill.llm.tokenizing import ID_TYPE, broadcast_encoder
from ratemill.operators.running import running_totals

_MAGIC = b"RMTOKEF1"
# Magic bytes, bytes per token id, number of leading null doc_ids, and first non-null doc_id.
_HEADER_FORMAT = "<8sBIq"
_READ_BATCH_TOKENS = 1 << 20
_READ_BATCH_DOCUMENTS = 1 << 16

# A batch of documents as (doc_ids, concatenated token ids, document boundaries).
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    part_tokens: int = 1 << 26,
) -> DataFrame:
    """Write each text's token ids plus `end_id` in ascending `doc_id` order; return the manifest.

    The texts are sorted with a single range shuffle. Each task streams its partition into parts of
    about `part_tokens` tokens. A document is never split across parts.

    A null or empty text is encoded as just `end_id`. Null doc_ids sort first. Rows with duplicate
    doc_ids are all written, ordered by text hash. Fails if the folder already has a manifest.
    """
    files = FileSet.at(docs.sparkSession, folder)
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    )
    id_bytes = 2 if max_token_id < 1 << 16 else 4

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, EncodedBatch]]:
        tokens_written = 0
        for batch in batches:
            for row_slice in iter_text_slices(
                batch["text"], min(CHUNK_BYTES, part_tokens)
            ):
                ids, bounds = get_encoder().encode(
                    batch["text"][row_slice].to_pylist(), end_id
                )
                yield tokens_written // part_tokens, (
                    batch["doc_id"][row_slice],
                    ids,
                    bounds,
                )
                tokens_written += len(ids)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_index, group in groupby(
            encode_batches(batches), key=lambda pair: pair[0]
        ):
            number = TaskContext.get().partitionId() << 32 | part_index
            name = files.new_name(number)
            counts = _write_part(
                files, name, id_bytes, (encoded for _, encoded in group)
            )
            yield pa.RecordBatch.from_pylist(
                [{"number": number, "name": name, **counts}]
            )

    texts_df = docs.select(document_id(), utf8_bytes("text").alias("text"))
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest_schema = "number long, name string, n_documents long, n_tokens long"
    return files.commit(sorted_df.mapInArrow(write_partition, manifest_schema))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, corpus-wide `start` offset, `n_tokens` and 32-bit `ids`."""
    files = FileSet.at(spark, folder)

    def read_part(entry: dict) -> Iterator[pa.RecordBatch]:
        reader = TokenPartReader(files, entry["name"])
        base_offset = entry["n_tokens_upto"] - entry["n_tokens"]
        for start in range(0, len(reader), _READ_BATCH_DOCUMENTS):
            indices = np.arange(
                start, min(start + _READ_BATCH_DOCUMENTS, len(reader)) + 1
            )
            offsets = reader.offsets(indices)
            doc_ids = reader.doc_ids(indices[:-1])
            lengths = np.diff(offsets)
            for row_slice in slices_by_size(lengths, _READ_BATCH_TOKENS):
                ids = reader.tokens(offsets[row_slice.start], offsets[row_slice.stop])
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[row_slice],
                        "start": base_offset + offsets[row_slice],
                        "n_tokens": lengths[row_slice],
                        "ids": to_binary_array(
                            lengths_to_bounds(lengths[row_slice]), ids
                        ),
                    }
                )

    parts_df = running_totals(files.manifest(spark), [], "number", ["n_tokens"])
    return read_manifest_entries(
        parts_df, read_part, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenPartReader:
    """Random-access reader for the documents in one part. Only the index is held in memory."""

    def __init__(self, files: FileSet, name: str):
        self._files, self._name = files, name
        with files.open(f"{name}.index") as stream:
            index = io.BytesIO(stream.read())
        header = index.read(struct.calcsize(_HEADER_FORMAT))
        magic, self._id_bytes, self._unnamed, self._first = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise LayoutError(f"{name}.index is no token index")
        self._boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index `number` in this part."""
        return self.tokens(*self.offsets(np.array([number, number + 1])))

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        return self._boundaries.take(indices).view(np.int64)

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        doc_ids = self._doc_ids.take(indices).view(np.int64) + self._first
        return pa.array(doc_ids, mask=indices < self._unnamed)

    def tokens(self, start: int, end: int) -> np.ndarray:
        n_bytes = int(end - start) * self._id_bytes
        with self._files.open(f"{self._name}.ids") as stream:
            data = stream.read_at(n_bytes, int(start) * self._id_bytes)
        if len(data) != n_bytes:
            raise LayoutError(f"{self._name}.ids is shorter than its index says")
        return np.frombuffer(data, f"<u{self._id_bytes}").astype(ID_TYPE)


def _write_part(
    files: FileSet, name: str, id_bytes: int, batches: Iterable[EncodedBatch]
) -> dict:
    doc_id_arrays, lengths = [], []
    with files.create(f"{name}.ids") as stream:
        for batch_doc_ids, ids, bounds in batches:
            stream.write(ids.astype(f"<u{id_bytes}").tobytes())
            doc_id_arrays.append(batch_doc_ids)
            lengths.append(np.diff(bounds))
    doc_ids = pa.concat_arrays(doc_id_arrays)
    boundaries = lengths_to_bounds(np.concatenate(lengths))
    min_doc_id = pc.min(doc_ids).as_py() or 0
    with files.create(f"{name}.index") as stream:
        stream.write(
            struct.pack(
                _HEADER_FORMAT, _MAGIC, id_bytes, doc_ids.null_count, min_doc_id
            )
        )
        stream.write(EliasFano.encode(boundaries).to_bytes())
        # Deltas may overflow int64, but are correct when read as unsigned.
        stream.write(
            EliasFano.encode(
                doc_ids.fill_null(min_doc_id).to_numpy() - min_doc_id
            ).to_bytes()
        )
    return {"n_documents": len(doc_ids), "n_tokens": int(boundaries[-1])}
