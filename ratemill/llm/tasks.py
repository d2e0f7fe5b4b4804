"""Helpers for running vectorized code inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ratemill.llm.ragged import slices_by_size

CHUNK_BYTES = 2 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Tool = TypeVar("Tool")


def utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few chunks, unless the session already sets a limit.

    By default Spark sends up to 64 MB per batch and holds several off-heap copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)


def iter_text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, so temporary arrays scale with `limit` rather than batch size.

    Unused memory is released to the OS after each slice because workers are reused across jobs.
    """
    for chunk in slices_by_size(pc.binary_length(texts).to_numpy(), limit):
        yield chunk
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    texts: Column,
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply the vectorized `func` as an Arrow UDF, producing one `return_type` value per text."""

    def process_batch(batch: pa.Array) -> pa.Array:
        results = [
            func(batch[chunk].to_pylist())
            for chunk in iter_text_slices(batch, portion_bytes)
        ]
        return pa.concat_arrays(results or [func([])])

    return F.arrow_udf(process_batch, return_type)(texts)


def cache_per_worker(
    spark: SparkSession, data: Any, build: Callable[[Any], Tool]
) -> Callable[[], Tool]:
    """Broadcast raw `data` and return a getter that computes `build(data)` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = build(cache["data"])
        return cache["tool"]

    return get_or_build
