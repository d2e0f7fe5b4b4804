"""Packing tokenized documents into as few training sequences as possible."""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.llm.bin_search import best_fit_decreasing, improve_packing
from ratemill.llm.ragged import (
    to_binary_array,
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from ratemill.llm.survivors import document_id
from ratemill.llm.tasks import iter_text_slices, utf8_bytes
from ratemill.llm.tokenizing import broadcast_encoder
from ratemill.operators.frames import union_all
from ratemill.workspace import materialize, unique_name


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based index), `start` (token offset), `length` and `ids` as
    little-endian 32-bit integers. A null or empty text yields one piece containing only `end_id`.
    Rows with null or duplicate document ids are processed normally.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, bounds = get_encoder().encode(batch["text"].to_pylist(), end_id)
        counts = -(-np.diff(bounds) // capacity)
        row_indices = parent_indices(lengths_to_bounds(counts))
        piece_indices = concat_ranges(np.zeros_like(counts), counts)
        piece_bounds = np.append(
            bounds[row_indices] + capacity * piece_indices, len(token_ids)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": capacity * piece_indices,
                "length": np.diff(piece_bounds),
                "ids": to_binary_array(piece_bounds, token_ids),
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            tokenize_batch(batch[chunk])
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(document_id(), utf8_bytes("text").alias("text")).mapInArrow(
        tokenize_partition, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 8192) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` so that no sequence exceeds `capacity`.

    Rows are hash-partitioned into pools of about `pool_size`, regardless of id or source. Each pool
    is packed with best-fit decreasing followed by local search. Underfull sequences are regrouped
    into fewer pools and repacked, as long as each round at least halves the number of pools.

    Other columns are preserved; existing `sequence_id` and `offset` columns are overwritten.
    Duplicate rows are all packed. A `length` that is null or outside 1..`capacity` raises an error.
    """
    row_id_col = unique_name("serial")
    free_space_col = unique_name("free")
    assignment_cols = ["sequence_id", "offset", free_space_col]
    null_assignments = dict.fromkeys(assignment_cols, F.lit(None).cast("long"))
    # Grouped Arrow functions do not support column names containing dots or backticks.
    aliases = {
        name: unique_name("carried")
        for name in pieces.columns
        if not name.isidentifier()
    }
    pieces = pieces.withColumnsRenamed(aliases)
    # Assign row ids after the checkpoint, so that a retried task partitions its rows the same way.
    indexed_pieces = materialize(pieces).withColumns(
        {**null_assignments, row_id_col: F.monotonically_increasing_id()}
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("sequence_id", "ascending"), (row_id_col, "ascending")])
        assignments = _assign_sequences(
            pool["length"], pool["sequence_id"], pool[row_id_col].to_numpy(), capacity
        )
        for name, values in zip(assignment_cols, assignments):
            pool = pool.set_column(
                pool.schema.get_field_index(name), name, pa.array(values)
            )
        return pool

    def partition_and_pack(
        df: DataFrame, partition_key: str, n_pools: int
    ) -> DataFrame:
        return df.groupBy(F.pmod(F.xxhash64(partition_key), n_pools)).applyInArrow(
            pack_pool, indexed_pieces.schema
        )

    full_sequences, n_pools = [], max(1, math.ceil(indexed_pieces.count() / pool_size))
    packed = partition_and_pack(indexed_pieces, row_id_col, n_pools)
    while n_pools > 1:
        packed = materialize(packed)
        underfull = packed.filter(F.col(free_space_col) > 0)
        next_n_pools = math.ceil(underfull.count() / pool_size)
        if not 0 < 2 * next_n_pools <= n_pools:
            break
        full_sequences.append(packed.filter(F.col(free_space_col) == 0))
        packed, n_pools = (
            partition_and_pack(underfull, "sequence_id", next_n_pools),
            next_n_pools,
        )
    result = union_all([*full_sequences, packed]).drop(row_id_col, free_space_col)
    return result.withColumnsRenamed({alias: name for name, alias in aliases.items()})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))

    def concat_ids(acc: Column, ids: Column) -> Column:
        return F.concat(acc, ids)

    return packed.groupBy("sequence_id").agg(
        F.aggregate(sorted_pieces["ids"], F.lit(b""), concat_ids).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _assign_sequences(
    piece_lengths: pa.ChunkedArray,
    previous_sequence_ids: pa.ChunkedArray,
    row_ids: np.ndarray,
    capacity: int,
) -> np.ndarray:
    """Return each row's sequence id (the sequence's first row id), offset and sequence free space."""
    lengths = piece_lengths.fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    if previous_sequence_ids.null_count:
        initial_bins = best_fit_decreasing(lengths.tolist(), capacity)
    else:
        initial_bins = [
            items.tolist()
            for items in np.split(
                lengths, run_bounds(previous_sequence_ids.to_numpy())[1:-1]
            )
        ]
    bins = improve_packing(initial_bins, capacity)

    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    row_indices = np.empty_like(slot_lengths)
    row_indices[np.argsort(slot_lengths, kind="stable")] = np.argsort(
        lengths, kind="stable"
    )
    bin_bounds = lengths_to_bounds([len(items) for items in bins])
    token_offsets = lengths_to_bounds(slot_lengths)
    bin_starts = bin_bounds[parent_indices(bin_bounds)]
    bin_ends = bin_bounds[parent_indices(bin_bounds) + 1]
    assignments = np.empty((3, len(row_indices)), np.int64)
    assignments[0, row_indices] = row_ids[row_indices[bin_starts]]
    assignments[1, row_indices] = token_offsets[:-1] - token_offsets[bin_starts]
    assignments[2, row_indices] = capacity - (
        token_offsets[bin_ends] - token_offsets[bin_starts]
    )
    return assignments
