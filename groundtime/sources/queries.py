"""File discovery and decoding as named queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from groundtime.feeds.airlines import BUILT_IN
from groundtime.schemas import SCHEMAS
from groundtime.sources.dropzone import (
    DEFAULT_WINDOW,
    RunWindow,
    filter_files_in_window,
    select_files_for_run,
)
from groundtime.sources.ledgers import extend_history, open_rejects
from groundtime.sources.store import create_temp_store
from groundtime.sources.workbooks import SheetSelection, decode_workbooks


def monthly_file_scan(
    spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the delivered files in the run window, with their feed, reference month and size."""
    drop_files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{data_dir}/drop_files.parquet"
    )
    return filter_files_in_window(drop_files, window).select(
        "source_file",
        BUILT_IN.route().alias("feed"),
        "reference_month",
        length("content").cast("long").alias("size_bytes"),
    )


def skipped_files(
    spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the files that a run skips without rejecting, with the reason. These may include misfiled reports."""
    reason = window.why_skipped(col("source_file")).alias("reason")
    files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{data_dir}/drop_files.parquet"
    )
    return files.select(
        "source_file", BUILT_IN.route().alias("feed"), "delivered_at", reason
    ).dropna(subset="reason")


def retry_failed_files(
    spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the files for the next run: those discovered, plus those that failed in the last run."""
    drop_files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{data_dir}/drop_files.parquet"
    )
    return select_files_for_run(
        drop_files, open_rejects(create_temp_store(spark, data_dir)), window
    )


def unprocessed_files(
    spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the newly discovered files, and append their keys to a temporary store's file history."""
    store = create_temp_store(spark, data_dir)
    draft = store.draft()
    new_files = extend_history(draft, monthly_file_scan(spark, data_dir, window))
    store.publish(draft)
    return new_files.select("source_file", "file_key", "feed", "reference_month")


def workbook_scan(
    spark: SparkSession, data_dir: str, sheets: SheetSelection = None
) -> DataFrame:
    """Return the rows of all delivered workbooks, and record unreadable files in a temporary store's reject ledger."""
    drop_files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{data_dir}/drop_files.parquet"
    )
    decoded = decode_workbooks(drop_files, sheets)
    store = create_temp_store(spark)
    draft = store.draft()
    draft.replace("reject_ledger", decoded.unreadable)
    store.publish(draft)
    return decoded.sheet_rows
