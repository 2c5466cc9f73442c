"""Helpers for the few steps that run Python on executors: listing files, and decoding and writing workbooks."""

import io
import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from math import ceil
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from groundtime.runtime.folders import Folder
from groundtime.runtime.scratch import create_scratch_folder

ArrowTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
        folder = Folder(spark, create_scratch_folder(spark, "code"))
        folder.create_file(f"{_PACKAGE_DIR.name}.zip", buffer.getvalue())
        context.addPyFile(f"{folder.location}/{_PACKAGE_DIR.name}.zip")
        _shipped_to.add(context)


def repartition_across_cores(
    df: DataFrame, keys: Sequence[str], piece: str | None = None, min_tasks: int = 1
) -> DataFrame:
    """Repartition by key across all cores, for steps that cost far more than AQE would estimate from data size.

    ``piece`` names a salt column that numbers the chunks of a large key, so that each goes to a different task.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * max(ceil(min_tasks / num_cores), 1)
    salted_hash = F.hash(lit(0), *keys).cast("long") + (col(piece) if piece else 0)
    return df.repartitionById(
        num_partitions, pmod(salted_hash, lit(num_partitions)).cast("int")
    )


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Folder.location`` URI to an Arrow file system and path."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    scheme, authority, path = re.fullmatch(r"([^:]+)://([^/]*)(.*)", location).groups()
    file_system, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return file_system, base_path.rstrip("/") + path
