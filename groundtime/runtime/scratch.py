"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Unlike a cached DataFrame, a materialized table survives executor loss, truncates the lineage, and lets
downstream queries prune columns and plan with accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from groundtime.runtime.folders import TempFolder

# Zstd level 1 compresses free-text columns to half the size of Snappy output, at about the same speed.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_MAX_CONCURRENT_ACTIONS = 12
_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="groundtime-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted when Spark exits, and return its path."""
    return TempFolder(spark, get_checkpoint_root(spark), prefix).location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so they do not accumulate in long-running jobs."""
    folder = TempFolder(spark, get_checkpoint_root(spark), "job")
    token = _job_folder.set(folder.location)
    try:
        yield
    finally:
        _job_folder.reset(token)
        folder.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique table path that is cleaned up with the current scope, or on Spark exit if there is no scope."""
    return f"{_job_folder.get() or create_scratch_folder(spark, 'table')}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table once and return a DataFrame that reads it back.

    To keep a result after the job's scope ends, pass a ``path`` obtained from ``new_scratch_path`` before entering it.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    # Dictionary encoding costs more than it saves for a table that is read only two or three times.
    rows.write.options(**PARQUET_OPTIONS).option(
        "parquet.enable.dictionary", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _start(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Any]
) -> Future:
    """Submit an action in the caller's scratch scope and Spark job group, so job cancellation propagates to it."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [_start(pool, spark, action) for action in actions]
    return [future.result() for future in futures]


def materialize_all(
    named_tables: Iterable[tuple[str, DataFrame]],
) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently, submitting each as soon as the iterable yields it."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: _start(pool, rows.sparkSession, partial(materialize, rows))
            for name, rows in named_tables
        }
    return {name: future.result() for name, future in futures.items()}
