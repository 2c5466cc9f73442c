"""The export job: write the review sheet for a range of months to a timestamped path."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from groundtime.functions.timing import parse_date
from groundtime.review.edits import Edits
from groundtime.review.sheet import (
    EARLIEST,
    LATEST,
    LINE_KEY,
    format_cells,
    sheet_lines,
    cast_sheet_columns,
)
from groundtime.review.sync import Sync
from groundtime.review.uploads import read_csv_uploads, read_workbook_uploads
from groundtime.runtime.scratch import PARQUET_OPTIONS, create_scratch_folder
from groundtime.schemas import SHEET_COLUMNS, STRING, record
from groundtime.sources.store import Store, create_temp_store
from groundtime.sources.tables import LOSSLESS_CSV, Tables, make_table_reader
from groundtime.sources.workbook_sink import (
    MOST_CELL_CHARACTERS,
    MOST_DATA_ROWS,
    write_workbooks,
)
from groundtime.sources.workbooks import read_workbooks

WORKBOOK_PARTITION_COLUMNS = ["airline", "reference_month"]


def build_export_path(base_dir: str, run_at: datetime | None = None) -> str:
    """Return the export directory path, timestamped with ``run_at`` or the current time."""
    return f"{base_dir}/review_{run_at or datetime.now():%Y_%m_%dT%H_%M_%S_%f}"


def _write_sheet(lines: DataFrame, path: str, file_format: str) -> None:
    sheet = lines.select(*SHEET_COLUMNS)
    if file_format == "csv":
        format_cells(sheet).write.options(
            **LOSSLESS_CSV, maxRecordsPerFile=MOST_DATA_ROWS
        ).csv(path)
    else:
        sheet.write.save(
            path, file_format, **(PARQUET_OPTIONS if file_format == "parquet" else {})
        )


def export_sheet(
    tables: Tables,
    path: str,
    first: date = EARLIEST,
    last: date = LATEST,
    file_format: str = "parquet",
) -> None:
    """Write the sheet as typed Parquet or CSV text. Rows are sorted by start date when read in file-name order."""
    _write_sheet(
        sheet_lines(tables, first, last, order=[asc_nulls_last("start_date")]),
        path,
        file_format,
    )


def read_exported_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a review sheet that was exported as Parquet."""
    return spark.read.schema(record(**SHEET_COLUMNS)).parquet(path)


def export_workbooks(
    tables: Tables,
    path: str,
    first: date = EARLIEST,
    last: date = LATEST,
    rows_per_workbook: int = MOST_DATA_ROWS,
) -> DataFrame:
    """Write the sheet as xlsx workbooks partitioned by airline and reference month, and return the files written."""
    lines = sheet_lines(tables, first, last).withColumn("undated", isnull("start_date"))
    sort_columns = ["undated", "start_date", *LINE_KEY]
    return write_workbooks(
        lines,
        path,
        list(SHEET_COLUMNS),
        WORKBOOK_PARTITION_COLUMNS,
        sort_columns,
        rows_per_workbook,
    )


def find_oversized_cells(
    tables: Tables, first: date = EARLIEST, last: date = LATEST
) -> DataFrame:
    """Return the cells that exceed the spreadsheet character limit. They are still exported without truncation."""
    string_columns = (
        name for name, data_type in SHEET_COLUMNS.items() if data_type == STRING
    )
    cells = array(
        *(
            struct(lit(name).alias("column"), length(name).alias("characters"))
            for name in string_columns
        )
    )
    oversized = F.filter(cells, lambda cell: cell["characters"] > MOST_CELL_CHARACTERS)
    return (
        sheet_lines(tables, first, last)
        .select("event_id", inline(oversized))
        .distinct()
    )


def find_round_trip_changes(store: Store, path: str) -> DataFrame:
    """Export the sheet as CSV, read it back unedited, and list the changes that uploading it would make.

    The result is empty for clean data, so each row identifies stored data that upload cleaning would modify. Rows
    are written in id order, so deduplication keeps the lowest id. The store is not modified.
    """
    _write_sheet(sheet_lines(store.read).orderBy(*LINE_KEY), path, "csv")
    upload = read_csv_uploads(store.spark, path)
    return Sync(Edits(upload), store.read, store.version + 1).delta().listing()


def export_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 50-column review sheet for all months, and read it back."""
    path = build_export_path(create_scratch_folder(spark, "export"))
    export_sheet(make_table_reader(spark, data_dir), path)
    return read_exported_sheet(spark, path)


def export_review_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the review sheet as workbooks, read them back, and summarise them by airline and month."""
    path = build_export_path(create_scratch_folder(spark, "export"))
    files = export_workbooks(make_table_reader(spark, data_dir), path)
    event_id, start_date = (
        get("cells", list(SHEET_COLUMNS).index(name))
        for name in ("event_id", "start_date")
    )
    lines = read_workbooks(path, files).sheet_rows.filter(col("row_no") > 1)
    return (
        lines.join(files, "source_file")
        .groupBy(WORKBOOK_PARTITION_COLUMNS)
        .agg(
            count_if(col("row_no") == 2).alias("workbooks"),
            count("*").alias("data_rows"),
            count_distinct(event_id).alias("events"),
            F.min(parse_date(start_date)).alias("first_start"),
            F.max(parse_date(start_date)).alias("last_start"),
        )
    )


def review_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that uploading an unedited export would change."""
    return find_round_trip_changes(
        create_temp_store(spark, data_dir),
        build_export_path(create_scratch_folder(spark, "export")),
    )


def workbook_upload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the review sheet as workbooks, read them back as an upload, and return the typed rows to be applied."""
    path = build_export_path(create_scratch_folder(spark, "export"))
    export_workbooks(make_table_reader(spark, data_dir), path)
    return cast_sheet_columns(read_workbook_uploads(spark, path)).select(*SHEET_COLUMNS)
