"""Ingest files as they arrive.

There is no watermark, because a late file still belongs to the month in its path. Records are deduplicated
against the store rather than in streaming state, so batch and streaming runs can be interleaved.

Both jobs run on a timer as well as on deliveries, because files can become eligible over time. A file that arrives
before its month stays in ``pending_files``, without being rejected, until a run window includes it. A rejected file
loads automatically once the fleet register is corrected, since every run reads the current state of the store.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from groundtime.feeds.airlines import BUILT_IN
from groundtime.feeds.spec import Feeds
from groundtime.functions.paths import reference_month
from groundtime.operators.changes import filter_by_parents, delete_by_key
from groundtime.operators.ordered import keep_first
from groundtime.plans.ingest import (
    Deliveries,
    Rules,
    StagedRun,
    complete_run,
    list_run_files,
    get_loaded_rows,
    stage_events,
)
from groundtime.runtime.folders import Folder
from groundtime.schemas import SCHEMAS
from groundtime.sources.dropzone import (
    DEFAULT_WINDOW,
    DEFAULT_ZONE,
    RunWindow,
    find_files,
    list_files,
    list_month_folders,
)
from groundtime.sources.ledgers import open_rejects
from groundtime.sources.store import Markers, Store, create_temp_store
from groundtime.sources.tables import stream_table
from groundtime.streaming.runner import DAILY_INTERVAL, start

# Reloads a table so that each micro-batch sees newly added rows.
DataFrameLoader = Callable[[], DataFrame]

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that forces a micro-batch on every trigger by emitting one null ``source_file``."""
    heartbeat = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return heartbeat.select(lit(None).cast("string").alias("source_file"))


def _pin_run_date(config: Rules) -> Rules:
    """Pin the run date so that files are consistently classified as due or early if the run crosses midnight."""
    return replace(config, window=replace(config.window, run_date=config.window.today))


def _filter_early_files(files: DataFrame, window: RunWindow) -> DataFrame:
    return files.filter(window.why_skipped(col("source_file")) == "too_new")


def _stage_due_files(
    store: Store, deliveries: Deliveries, interruptions: DataFrame, config: Rules
) -> StagedRun:
    """Stage a run and record which files remain pending. ``deliveries`` must include the current pending files."""
    run = stage_events(store, deliveries, interruptions, config)
    pending = delete_by_key(
        _filter_early_files(deliveries.files, config.window), run.files, ["source_file"]
    )
    run.draft.replace("pending_files", pending.distinct())
    return run


def ingest_deliveries(
    store: Store,
    file_stream: DataFrame,
    sheet_rows: DataFrameLoader,
    interruptions: DataFrameLoader,
    config: Rules,
    interval: str | None = DAILY_INTERVAL,
    retry_rejects: bool = False,
) -> StreamingQuery:
    """Ingest a stream of ``source_file`` paths, loading all rows of each file from ``sheet_rows``.

    Every trigger is logged as a run, even if no files arrived. With ``retry_rejects``, each run also retries all
    files in the reject ledger. A file stays in the ledger until it is processed without failures.
    """

    def publish_batch(files: DataFrame, marks: Markers) -> None:
        candidates = files.dropna().union(
            store.read("pending_files").select("source_file")
        )
        deliveries = Deliveries.from_tables(candidates, sheet_rows(), retry_rejects)
        complete_run(
            _stage_due_files(store, deliveries, interruptions(), _pin_run_date(config)),
            marks=marks,
        )

    trigger_stream = file_stream.select("source_file").union(
        _heartbeat_stream(store.spark)
    )
    return start(trigger_stream, store, "scheduled_deliveries", publish_batch, interval)


def watch_folder(
    store: Store,
    root: str,
    interruptions: DataFrameLoader,
    config: Rules,
    interval: str | None = DAILY_INTERVAL,
    archive: str | None = None,
    retry_rejects: bool = False,
    month_folders: bool = False,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Ingest new and modified workbooks under ``root``.

    Spark's file source ignores empty files and folders such as ``_resent``, and tracks every path on the driver.
    Each micro-batch therefore runs a distributed listing and anti-joins it against ``watched_files``, the files
    already processed. A micro-batch with nothing to do does not modify the store.

    ``retry_rejects`` logs every micro-batch as a run and also retries the files in the reject ledger.
    ``month_folders`` lists only the run window's months under ``zone``. Files are left in place unless
    ``archive`` is set, in which case Spark moves the files it detects to that folder. Early and rejected files
    are then read from the archive when they become due or are retried.
    """
    spark, trigger_stream, moved_to = store.spark, _heartbeat_stream(store.spark), None
    if archive:
        location = Folder(spark, root).location
        reader = spark.readStream.schema(_FILE_SCHEMA).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        file_stream = reader.load(
            location, "binaryFile", cleanSource="archive", sourceArchiveDir=archive
        )
        # Spark preserves the full source path under the archive folder.
        trigger_stream, moved_to = (
            trigger_stream.union(file_stream.select("path")),
            archive + urlsplit(location).path,
        )

    def list_candidate_files(window: RunWindow) -> DataFrame:
        airlines = [feed.airline for feed in config.feeds]
        listing = (
            list_month_folders(spark, root, window, airlines, zone)
            if month_folders
            else list_files(spark, root)
        )
        new_files = listing.join(
            store.read("watched_files"), SCHEMAS["watched_files"].names, "left_anti"
        )
        backlog = store.read("pending_files").select("source_file")
        if retry_rejects:
            backlog = backlog.union(open_rejects(store).select("source_file"))
        backlog_listings = [
            find_files(folder, backlog) for folder in (root, moved_to) if folder
        ]
        ranked = (
            files.withColumn("rank", lit(rank))
            for rank, files in enumerate([new_files, *backlog_listings])
        )
        candidates = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), ranked
        )
        return keep_first(candidates, ["source_file"], ["rank"]).drop("rank")

    def publish_batch(_: DataFrame, marks: Markers) -> None:
        run_config = _pin_run_date(config)
        deliveries = Deliveries.from_workbooks(
            root, list_candidate_files(run_config.window), retry_rejects, moved_to
        )
        candidates = deliveries.files.select(SCHEMAS["watched_files"].names)
        early = _filter_early_files(candidates, run_config.window)
        pending = store.read("pending_files")
        changes = (
            list_run_files(store, deliveries, run_config),
            early.subtract(pending),
            pending.subtract(early),
        )
        if retry_rejects or not all(files.isEmpty() for files in changes):
            run = _stage_due_files(store, deliveries, interruptions(), run_config)
            processed = filter_by_parents(candidates, run.files, "source_file")
            run.draft.append(
                "watched_files",
                processed.join(
                    store.read("watched_files"), candidates.columns, "left_anti"
                ),
            )
            complete_run(run, marks=marks)

    # A checkpoint is tied to one set of sources, so each mode has its own. The store tracks loaded files for both.
    return start(
        trigger_stream,
        store,
        "watch_and_archive" if archive else "watch",
        publish_batch,
        interval,
    )


def get_delivery_status(store: Store, feeds: Feeds = BUILT_IN) -> DataFrame:
    """Return each file's receipt from its first run. Pending files have a null ``taken_on`` and zero counts."""
    processed = keep_first(
        store.read("file_receipts"), ["source_file"], ["version"]
    ).drop("folder_month", "version")
    pending = delete_by_key(
        store.read("pending_files"), processed, ["source_file"]
    ).select(
        "source_file",
        feeds.route().alias("feed"),
        reference_month(col("source_file")).alias("reference_month"),
    )
    defaults = {"event_rows": 0, "inserted": 0, "rejected": False}
    return processed.unionByName(pending, allowMissingColumns=True).fillna(defaults)


def stream_ingest(
    spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Ingest deliveries as a stream, and return the key and source row of each inserted event."""
    store = create_temp_store(spark, data_dir)
    file_stream = stream_table(spark, data_dir, "drop_files")
    # Reload these tables in each micro-batch to pick up the rows that arrived with its files.
    sheet_rows = partial(
        spark.read.schema(SCHEMAS["sheet_rows"]).parquet,
        f"{data_dir}/sheet_rows.parquet",
    )
    interruptions = partial(
        spark.read.schema(SCHEMAS["interruptions"]).parquet,
        f"{data_dir}/interruptions.parquet",
    )
    ingest_deliveries(
        store, file_stream, sheet_rows, interruptions, Rules(window), interval=None
    ).awaitTermination()
    return get_loaded_rows(store)
