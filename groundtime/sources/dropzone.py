"""File discovery: list the drop zone and select the files for a run to process."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    make_date,
    split,
    upper,
    when,
    year,
)

from groundtime.functions.paths import file_key, file_name, reference_month
from groundtime.functions.timing import month_spine
from groundtime.operators.changes import delete_by_key
from groundtime.operators.shaping import conform_to_schema
from groundtime.runtime.folders import Folder
from groundtime.runtime.workers import (
    open_location,
    repartition_across_cores,
    ship_package,
)
from groundtime.schemas import SCHEMAS

# The folder under the root that contains the region folders.
DEFAULT_ZONE = "drop"

_ENTRY_SCHEMA = SCHEMAS["watched_files"]


@dataclass(frozen=True)
class RunWindow:
    """A run's file discovery criteria: a name prefix and a range from ``since`` to one month after ``run_date``.

    Without a ``run_date``, the end of the window follows the current date, as long-running streams require.
    """

    since: date
    run_date: date | None = None
    prefix: str = "OOS_DATA"

    @property
    def today(self) -> date:
        """The run date, defaulting to the current date."""
        return self.run_date or date.today()

    def last_day(self) -> Column:
        """Return the inclusive upper bound on reference months. Airlines submit some reports ahead of their month."""
        return add_months(lit(self.today), 1)

    def months(self) -> Column:
        """Return an array of the month start dates in the window, or null if there are none."""
        return F.filter(
            month_spine(lit(self.since), self.last_day()),
            lambda month: month >= self.since,
        )

    def covers(self, path: Column, folder_month: Column | None = None) -> Column:
        """Check whether a path matches the prefix and its month starts within the window. Delivery time is ignored.

        If given, ``folder_month`` is used for the upper bound check, even if a subfolder gives the file
        a later reference month.
        """
        month = reference_month(path)
        due_month = month if folder_month is None else folder_month
        return (
            self._is_named(path)
            & (month >= self.since)
            & (due_month <= self.last_day())
        )

    def why_skipped(self, path: Column) -> Column:
        """Return a path's skip reason (``other_name``, ``no_month``, ``too_old`` or ``too_new``), or null if none."""
        month = reference_month(path)
        return (
            when(~self._is_named(path), "other_name")
            .when(month.isNull(), "no_month")
            .when(month < self.since, "too_old")
            .when(month > self.last_day(), "too_new")
        )

    def _is_named(self, path: Column) -> Column:
        return upper(file_name(path)).startswith(self.prefix)


# The default run window for the named queries.
DEFAULT_WINDOW = RunWindow(since=date(2022, 3, 1), run_date=date(2023, 12, 15))


def _to_entry(info: fs.FileInfo, base_path: str) -> dict:
    relative_path = info.path[len(base_path) :].lstrip("/")
    return {"source_file": relative_path} | (
        {"size_bytes": info.size, "delivered_at": info.mtime} if info.is_file else {}
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], location: str, levels: int | None
) -> Iterator[pa.RecordBatch]:
    """Replace folder entries (null size) with their contents, ``levels`` deep or fully recursively if it is None."""
    file_system, base_path = open_location(location)
    for batch in batches:
        is_folder = batch["size_bytes"].is_null()
        yield batch.filter(batch["size_bytes"].is_valid())
        pending = [
            (name, 1) for name in batch["source_file"].filter(is_folder).to_pylist()
        ]
        while pending:
            folder, depth = pending.pop()
            selector = fs.FileSelector(
                f"{base_path}/{folder}".rstrip("/"),
                allow_not_found=True,
                recursive=not levels,
            )
            try:
                infos = file_system.get_file_info(selector)
            except NotADirectoryError:
                continue
            entries = []
            for info in infos:
                entry = _to_entry(info, base_path)
                is_subfolder = info.type == fs.FileType.Directory
                if info.is_file or (is_subfolder and depth == levels):
                    entries.append(entry)
                elif is_subfolder and levels:
                    pending.append((entry["source_file"], depth + 1))
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _init_listing(
    spark: SparkSession, root: str, start_folder: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Return the entry for ``start_folder`` under ``root``, and a function that expands folder entries on executors."""
    folder = Folder(spark, root)
    if not Folder(spark, f"{root}/{start_folder}").exists():
        raise FileNotFoundError(f"{root}/{start_folder}")
    ship_package(spark)

    def expand(entries: DataFrame, levels: int | None) -> DataFrame:
        repartitioned = repartition_across_cores(
            conform_to_schema(entries, _ENTRY_SCHEMA), ["source_file"]
        )
        return repartitioned.mapInArrow(
            partial(_expand_folders, location=folder.location, levels=levels),
            _ENTRY_SCHEMA,
        )

    return (
        spark.range(1, numPartitions=1).select(lit(start_folder).alias("source_file")),
        expand,
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` with its relative path, ``size_bytes`` and ``delivered_at`` (mtime in UTC).

    The listing runs on executors and repartitions the folders after the region and airline levels, and again after
    the year and month levels. Spark's built-in file index would hold the whole listing in one process, and
    skips empty files and folders whose names start with ``_`` or ``.``.
    """
    entries, expand = _init_listing(spark, root, "")
    return reduce(expand, (2, 2, None), entries)


def list_month_folders(
    spark: SparkSession,
    root: str,
    window: RunWindow,
    airlines: Sequence[str],
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """List files like ``list_files``, but only under ``<zone>/<region>/<airline>/<YYYY>/<MM>``, adding ``folder_month``.

    Only the regions are discovered by listing. The month paths are generated from the airlines and the window and
    probed on executors, so the cost does not grow with the zone's history. Missing folders are ignored, and folders
    with other names or at other depths are never found. Pass an empty ``zone`` if the regions are directly in ``root``.
    """
    zone_entry, expand = _init_listing(spark, root, zone)
    month = col("month")
    path = format_string(
        "%s/%s/%04d/%02d", "source_file", "airline", year(month), F.month(month)
    )
    folders = (
        expand(zone_entry, 1)
        .filter(isnull("size_bytes"))
        .withColumn("airline", explode(lit(list(airlines))))
        .withColumn("month", explode(window.months()))
        .select(path.alias("source_file"))
    )
    segments = split("source_file", "/")
    year_index = len(PurePosixPath(zone).parts) + 2
    folder_month = make_date(
        segments[year_index].cast("int"), segments[year_index + 1].cast("int"), lit(1)
    )
    return expand(folders, None).withColumn("folder_month", folder_month)


def find_files(root: str, paths: DataFrame) -> DataFrame:
    """Look up the ``list_files`` entries for the given ``source_file`` paths without listing any folder."""
    location = Folder(paths.sparkSession, root).location

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_location(location)
        for batch in batches:
            infos = file_system.get_file_info(
                [f"{base_path}/{name}" for name in batch["source_file"].to_pylist()]
            )
            yield pa.RecordBatch.from_pylist(
                [_to_entry(info, base_path) for info in infos if info.is_file],
                batch.schema,
            )

    ship_package(paths.sparkSession)
    return conform_to_schema(
        paths.select("source_file").dropna().distinct(), _ENTRY_SCHEMA
    ).mapInArrow(stat_files, _ENTRY_SCHEMA)


def filter_files_in_window(files: DataFrame, window: RunWindow) -> DataFrame:
    """Return the files that the window covers, with their ``reference_month``."""
    path = col("source_file")
    return files.filter(window.covers(path)).withColumn(
        "reference_month", reference_month(path)
    )


def select_files_for_run(
    files: DataFrame, rejects: DataFrame, window: RunWindow
) -> DataFrame:
    """Return the discovered files, plus every file in the last reject ledger regardless of name or month.

    ``origin`` is ``scan``, ``retry`` or ``both``, and ``open_errors`` counts a file's distinct errors.
    Rejected files that are no longer in the drop zone are included with ``present`` set to false.
    """
    in_window = window.covers(
        col("source_file"),
        col("folder_month") if "folder_month" in files.columns else None,
    )
    delivered_files = files.select(
        "source_file", in_window.eqNullSafe(True).alias("scanned")
    )
    error_counts = rejects.groupBy("source_file").agg(
        count_distinct("error").alias("errors")
    )
    origin = (
        when(isnull("errors"), "scan").when(col("scanned"), "both").otherwise("retry")
    )
    return (
        delivered_files.unionByName(error_counts, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(F.max("scanned").alias("scanned"), F.max("errors").alias("errors"))
        .filter(col("scanned") | isnotnull("errors"))
        .select(
            "source_file",
            origin.alias("origin"),
            isnotnull("scanned").alias("present"),
            coalesce("errors", lit(0)).alias("open_errors"),
        )
    )


def exclude_processed_files(files: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``file_key`` and drop the files whose key was recorded by an earlier run."""
    return delete_by_key(
        files.withColumn("file_key", file_key(col("source_file"))),
        history,
        ["file_key"],
    )
