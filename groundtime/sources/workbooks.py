"""Decode xlsx workbooks into sheet rows.

Files are distributed across tasks. A compressed sheet is not seekable, so for a large workbook several
tasks each decompress it, which is cheap, and parse only the rows in their own split.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import suppress
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sequence,
)

from groundtime.functions.numbers import total
from groundtime.runtime.folders import Folder
from groundtime.runtime.scratch import materialize
from groundtime.runtime.workers import (
    open_location,
    repartition_across_cores,
    ship_package,
)
from groundtime.sources.xlsx import WorkbookSplit, Workbook

# Sheets to read, by name or index; None selects all sheets.
SheetSelection = Collection[str | int] | None

_DECODED_SCHEMA = "source_file string, sheet_index int, row_no long, sheet string, cells array<string>, error string"
_ARROW_TYPES = (
    pa.string(),
    pa.int32(),
    pa.int64(),
    pa.string(),
    pa.list_(pa.string()),
    pa.string(),
)
_ROWS_PER_BATCH = 2048
# Workbooks compress about 10x, so this takes roughly ten seconds to parse.
_BYTES_PER_TASK = 8 << 20
_FILE_OPEN_COST_BYTES = 4 << 10
_BYTES_PER_SPLIT = 2 << 20
# Every split decompresses the whole file, so more splits give diminishing returns.
_MAX_SPLITS = 8


class DecodeResult(NamedTuple):
    """The rows of all readable workbooks, plus one ``source_file`` and ``error`` row per unreadable file."""

    sheet_rows: DataFrame
    unreadable: DataFrame


def _to_record_batch(rows: tuple[tuple, ...]) -> pa.RecordBatch:
    columns = [
        pa.array(values, arrow_type)
        for values, arrow_type in zip(zip(*rows), _ARROW_TYPES)
    ]
    return pa.record_batch(
        columns,
        names=["source_file", "sheet_index", "row_no", "sheet", "cells", "error"],
    )


def _iter_file_rows(
    source_file: str, content: bytes, sheets: SheetSelection, share: WorkbookSplit
) -> Iterator[tuple]:
    """Yield a file's rows. If it is corrupt, end with a record holding the error and the last row number read."""
    row_no = None
    try:
        for sheet_index, row_no, sheet, cells in Workbook(content).rows(sheets, share):
            yield source_file, sheet_index, row_no, sheet, cells, None
    except MemoryError:
        raise
    # Catch broadly: corrupt archives and XML raise many unrelated exception types, and no I/O happens here.
    except Exception as error:
        yield source_file, None, row_no, None, None, f"{type(error).__name__}: {error}"


def _distribute_splits(files: DataFrame) -> DataFrame:
    """Explode files into one row per split and repartition based on the total input size."""
    size = col("size_bytes").cast("long")
    (total_bytes,) = files.agg(total(size + _FILE_OPEN_COST_BYTES)).first()
    with_split_count = files.withColumn(
        "shares", least(floor(size / _BYTES_PER_SPLIT) + 1, lit(_MAX_SPLITS))
    )
    splits = with_split_count.withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    return repartition_across_cores(
        splits, ["source_file"], piece="share", min_tasks=total_bytes // _BYTES_PER_TASK
    )


def _decode(
    files: DataFrame,
    read_contents: Callable[[pa.RecordBatch], Iterator[bytes]],
    sheets: SheetSelection,
) -> DecodeResult:
    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file, content in zip(
                batch.select(["source_file", "share", "shares"]).to_pylist(),
                read_contents(batch),
            ):
                yield from _iter_file_rows(
                    file["source_file"],
                    content,
                    sheets,
                    WorkbookSplit(file["share"], file["shares"]),
                )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_to_record_batch, batched(iter_rows(batches), _ROWS_PER_BATCH))

    ship_package(files.sparkSession)
    decoded = materialize(
        _distribute_splits(files).mapInArrow(decode_partition, _DECODED_SCHEMA)
    )
    rows = decoded.filter(isnull("error")).drop("error")
    failures = decoded.filter(isnotnull("error"))
    # Rows are emitted as they are parsed, so drop the partial output of files that failed midway.
    if not failures.filter(isnotnull("row_no")).isEmpty():
        rows = rows.join(failures, "source_file", "left_anti")
    return DecodeResult(
        rows, failures.groupBy("source_file").agg(F.min("error").alias("error"))
    )


def decode_workbooks(files: DataFrame, sheets: SheetSelection = None) -> DecodeResult:
    """Decode the ``content`` of each ``source_file``. ``sheets`` selects sheets by name or index.

    Dates become ``yyyy-MM-dd HH:mm:ss``, times ``H:mm:ss`` and booleans ``True`` or ``False``. Other
    numbers keep their stored digits.
    """
    with_content = files.filter(isnotnull("content")).select(
        "source_file", "content", length("content").alias("size_bytes")
    )
    return _decode(
        with_content,
        lambda batch: (content.as_py() for content in batch["content"]),
        sheets,
    )


def _read_first_existing(paths: Iterable[tuple[fs.FileSystem, str]]) -> bytes:
    """Read the first path that exists. Other I/O errors fail the task so that Spark retries it."""
    for file_system, path in paths:
        with suppress(FileNotFoundError), file_system.open_input_file(path) as stream:
            return stream.readall()
    # The file was removed after it was listed.
    return b""


def read_workbooks(
    root: str,
    files: DataFrame,
    sheets: SheetSelection = None,
    moved_to: str | None = None,
) -> DecodeResult:
    """Read and decode only the listed ``files``, given as ``source_file`` (relative to ``root``) and ``size_bytes``.

    Falls back to ``moved_to`` for files that are no longer under ``root``.
    """
    locations = [
        Folder(files.sparkSession, folder).location
        for folder in (root, moved_to)
        if folder
    ]

    def read_contents(batch: pa.RecordBatch) -> Iterator[bytes]:
        search_roots = list(map(open_location, locations))
        for name in batch["source_file"].to_pylist():
            yield _read_first_existing(
                (file_system, f"{base_path}/{name}")
                for file_system, base_path in search_roots
            )

    return _decode(files.select("source_file", "size_bytes"), read_contents, sheets)
