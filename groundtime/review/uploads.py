"""Read edited review sheets into ``review_rows``: string cells with their source file and row number.

A file's upload time is its modification time in UTC.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    convert_timezone,
    explode,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    when,
)

from groundtime.functions.paths import file_name
from groundtime.operators.sheets import bind_columns, find_headers
from groundtime.runtime.folders import Folder
from groundtime.runtime.scratch import materialize
from groundtime.schemas import EVENT_FIELDS, SCHEMAS, SHEET_COLUMNS, STRING, record
from groundtime.sources.dropzone import find_files, list_files
from groundtime.sources.tables import LOSSLESS_CSV
from groundtime.sources.workbooks import read_workbooks


class MalformedSheetError(ValueError):
    """Raised when an upload cannot be read in full. Applying a partial upload would delete the links it omits."""


class Uploads(NamedTuple):
    """The ``review_rows`` of the valid workbooks, and a listing of all files with a nullable ``error`` column."""

    rows: DataFrame
    files: DataFrame


def _raise_if_malformed(errors: DataFrame) -> None:
    if sample_errors := errors.take(10):
        raise MalformedSheetError(
            "; ".join(f"{name}: {error}" for name, error in sample_errors)
        )


def read_csv_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV sheets at ``path``, which must have the 50 sheet columns in export order."""
    reader = spark.read.schema(record(**dict.fromkeys(SHEET_COLUMNS, STRING)))
    cells = reader.options(**LOSSLESS_CSV, enforceSchema=False, mode="FAILFAST").csv(
        path
    )
    # A multiline CSV file is read sequentially by a single task, so these ids are consecutive within each file.
    row_id = monotonically_increasing_id()
    mtime = convert_timezone(
        None, lit("UTC"), col("_metadata.file_modification_time").cast("timestamp_ntz")
    )
    metadata_columns = {
        "source_file": col("_metadata.file_path"),
        "uploaded_at": mtime,
        "read_no": row_id,
    }
    rows = materialize(cells.withColumns(metadata_columns))
    file_offsets = materialize(
        rows.groupBy("source_file").agg(F.min("read_no").alias("first_read_no"))
    )
    row_no = col("read_no") - col("first_read_no") + 2
    return (
        rows.join(file_offsets, "source_file")
        .withColumn("row_no", row_no)
        .select(SCHEMAS["review_rows"].names)
    )


def list_workbooks(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the base folder and the relative path, size and upload time of each workbook at or under ``path``."""
    if path.lower().endswith(".xlsx"):
        workbook = Folder(spark, path)
        if not workbook.exists():
            raise FileNotFoundError(path)
        folder, _, basename = workbook.location.rpartition("/")
        files = find_files(
            folder,
            spark.range(1, numPartitions=1).select(lit(basename).alias("source_file")),
        )
    else:
        folder = path
        name = lower(file_name(col("source_file")))
        # Skip "~$" files, which are the lock files of open workbooks.
        files = list_files(spark, folder).filter(
            name.endswith(".xlsx") & ~name.startswith("~$")
        )
    return folder, files.withColumnRenamed("delivered_at", "uploaded_at")


def load_workbook_uploads(folder: str, files: DataFrame) -> Uploads:
    """Read the first sheet of each file returned by ``list_workbooks``, matching columns by header name.

    A file is rejected entirely if any of its content is corrupt or any of the 50 required columns is missing.
    Optional event fields present in any sheet, such as ``station``, are also read.
    """
    sheet_rows, corrupt_files = read_workbooks(folder, files, sheets=[0])
    missing = array_join(array_except(lit(list(SHEET_COLUMNS)), "column_names"), ", ")
    header_error = when(isnull("column_names"), "no header").when(
        missing != "", concat(lit("no column "), missing)
    )
    checked_files = materialize(
        files.join(find_headers(sheet_rows, ["source_file"]), "source_file", "left")
        .join(corrupt_files, "source_file", "left")
        .withColumn("error", coalesce("error", header_error))
    )
    valid_files = checked_files.filter(isnull("error"))
    optional = lit([name for name in EVENT_FIELDS if name not in SHEET_COLUMNS])
    extra_columns = (
        valid_files.select(explode(array_intersect(optional, "column_names")))
        .distinct()
        .collect()
    )
    columns = [*SHEET_COLUMNS, *sorted(name for (name,) in extra_columns)]
    rows = bind_columns(
        sheet_rows, valid_files, columns, lit(columns), carry=["uploaded_at"]
    )
    return Uploads(rows, checked_files.select(*files.columns, "error"))


def read_workbook_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read all workbooks at or under ``path`` into one DataFrame. Raise ``MalformedSheetError`` if any is invalid."""
    folder, files = list_workbooks(spark, path)
    uploads = load_workbook_uploads(folder, materialize(files))
    _raise_if_malformed(uploads.files.select("source_file", "error").dropna())
    return uploads.rows
