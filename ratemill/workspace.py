"""Spark session utilities for shared scratch storage, caching, config overrides and concurrency."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ratemill.errors import SetupError
from ratemill.sources.files import SharedPath

Item = TypeVar("Item")
Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise SetupError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for both directories and tables."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/ratemill/{unique_name(prefix)}"


def temporary_folder(
    spark: SparkSession, prefix: str
) -> AbstractContextManager[SharedPath]:
    """Return a context manager for a shared scratch directory, valid only inside the block."""
    return SharedPath(spark, scratch_folder(spark, prefix)).created_for_now()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the shared directory and truncate its lineage.

    A checkpoint inherits Spark's size estimate, which every self-join squares. In an iterative job
    the optimizer would soon be multiplying numbers with millions of digits, so a DataFrame whose
    estimate is too large is written to Parquet and read back instead, which resets its statistics.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, "step")
    if frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**1024:
        return frame.checkpoint()
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for reuse across actions and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply `defaults` for settings that are not already set on the session."""
    unset = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return changed_settings(spark, unset)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
