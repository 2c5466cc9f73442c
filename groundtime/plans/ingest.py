"""The ingest job: load delivered sheets into the event store exactly once, and record failures for retry.

A run stages its events, then its ledger, history and log, and publishes them as one store version. If
it fails at any point before publishing, a restart behaves the same as a first run.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from groundtime.feeds.airlines import BUILT_IN
from groundtime.feeds.binding import inspect_files, get_invalid_files
from groundtime.feeds.canonical import build_loadable_events
from groundtime.feeds.interruptions import Scope, filter_in_scope
from groundtime.feeds.matching import MatchTables
from groundtime.feeds.spec import Feeds
from groundtime.functions.identifiers import generate_record_id
from groundtime.functions.numbers import total
from groundtime.functions.paths import reference_month
from groundtime.functions.text import compose
from groundtime.operators.bloom import may_share_key, split_by_bloom_filter
from groundtime.operators.changes import flag_new_rows, upsert_by_key, delete_by_key
from groundtime.operators.joins import flag_members, lookup_join
from groundtime.operators.ordered import keep_first
from groundtime.operators.shaping import conform_to_schema, union_tables
from groundtime.runtime.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    run_concurrently,
)
from groundtime.schemas import CANONICAL_FIELDS, DATE, ROW_ID, SCHEMAS, STRING, record
from groundtime.sources.dropzone import (
    DEFAULT_WINDOW,
    DEFAULT_ZONE,
    RunWindow,
    select_files_for_run,
    find_files,
    list_files,
    list_month_folders,
    exclude_processed_files,
)
from groundtime.sources.ledgers import extend_history, file_history, open_rejects
from groundtime.sources.store import Draft, Markers, Store, create_temp_store
from groundtime.sources.workbooks import read_workbooks

OUTCOMES = (
    "inserted",
    "already_loaded",
    "duplicate",
    "unknown_aircraft",
    "out_of_scope",
)


@dataclass(frozen=True)
class Rules:
    """Configuration for an ingest run.

    Attributes:
        window: The run window used for file discovery.
        feeds: The supported feed layouts.
        scope: The filter for the interruptions that events are matched to.
        fleet_type: The only fleet whose events are stored. Others are dropped without a reject.
        event_key: The columns used to deduplicate events.
        skip_seen: Whether to skip files in the history, unless their last attempt failed.
    """

    window: RunWindow
    feeds: Feeds = BUILT_IN
    scope: Scope = Scope()
    fleet_type: str = "E-JET E2"
    event_key: tuple[str, ...] = ("aircraft_id", "start_date", "start_time")
    skip_seen: bool = False


def rows_of_files(sheet_rows: DataFrame, files: DataFrame | None) -> DataFrame:
    """Materialize the rows from ``files`` so that a run scans the full table only once. If None, return all rows.

    A Bloom filter is applied during the scan. A join is only needed to remove its few false positives.
    """
    if files is None:
        return sheet_rows
    files = materialize(files.select("source_file"))
    prefiltered = materialize(
        sheet_rows.filter(
            isnotnull("source_file") & may_share_key(files, ["source_file"])
        )
    )
    false_positives = materialize(
        prefiltered.select("source_file")
        .distinct()
        .join(files, "source_file", "left_anti")
    )
    if false_positives.isEmpty():
        return prefiltered
    candidates, confirmed = split_by_bloom_filter(
        prefiltered, false_positives, ["source_file"]
    )
    return confirmed.unionByName(
        materialize(delete_by_key(candidates, false_positives, ["source_file"]))
    )


@dataclass(frozen=True)
class Deliveries:
    """The input files available to a run.

    Attributes:
        files: One ``source_file`` per file.
        sheet_rows: Returns the rows of the given files, or all rows if passed None.
        must_have_rows: Whether a file with no rows is rejected as unreadable. If False, this run is not
            responsible for decoding it.
        retries_rejects: Whether the run retries every file in the reject ledger. If False, it retries only
            those in ``files`` and retains the ledger entries of the others.
    """

    files: DataFrame
    sheet_rows: Callable[[DataFrame], DataFrame]
    must_have_rows: bool = False
    retries_rejects: bool = True

    @classmethod
    def from_tables(
        cls, drop_files: DataFrame, sheet_rows: DataFrame, retries_rejects: bool = True
    ) -> "Deliveries":
        """Create deliveries from files that are already decoded into tables."""
        return cls(
            drop_files.select("source_file"),
            partial(rows_of_files, sheet_rows),
            False,
            retries_rejects,
        )

    @classmethod
    def from_workbooks(
        cls,
        root: str,
        listing: DataFrame,
        retries_rejects: bool = True,
        moved_to: str | None = None,
    ) -> "Deliveries":
        """Create deliveries from the listed workbooks under ``root`` or ``moved_to``. The files are not modified."""
        files = materialize(listing)

        def read_sheet_rows(requested_files: DataFrame | None) -> DataFrame:
            selected_files = (
                files
                if requested_files is None
                else files.join(requested_files, "source_file", "left_semi")
            )
            return read_workbooks(root, selected_files, moved_to=moved_to).sheet_rows

        return cls(
            files, read_sheet_rows, must_have_rows=True, retries_rejects=retries_rejects
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Deliveries":
        """Create deliveries from all workbooks under ``root``."""
        return cls.from_workbooks(root, list_files(spark, root))

    @classmethod
    def from_month_folders(
        cls, store: Store, root: str, config: Rules, zone: str = DEFAULT_ZONE
    ) -> "Deliveries":
        """Create deliveries from the feeds' month folders in the run window, plus rejected files in any folder."""
        listed_files = list_month_folders(
            store.spark,
            root,
            config.window,
            [feed.airline for feed in config.feeds],
            zone,
        )
        all_files = listed_files.unionByName(
            find_files(root, open_rejects(store)), allowMissingColumns=True
        )
        return cls.from_workbooks(
            root, keep_first(all_files, ["source_file"], [isnull("folder_month")])
        )


class StagedRun(NamedTuple):
    """A run whose events are written but not yet published."""

    draft: Draft
    deliveries: Deliveries
    rules: Rules
    files: DataFrame
    outcomes: DataFrame


def resolve_aircraft(events: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Look up ``aircraft_id`` and ``fleet_type`` by registration. A reused registration resolves to its lowest id."""
    aircraft_lookup = keep_first(
        aircraft.filter(isnotnull("registration")), ["registration"], ["aircraft_id"]
    )
    return lookup_join(
        events, aircraft_lookup, ["registration"], spread_nulls_by=ROW_ID
    )


def assign_outcomes(resolved: DataFrame, stored: DataFrame, config: Rules) -> DataFrame:
    """Assign one of ``OUTCOMES`` to each resolved event.

    A file's first row for a key is ``already_loaded``, rather than a ``duplicate``, if a stored event has the same key
    and source file. This allows a whole file to be retried after one of its rows failed. Stored events are filtered
    to the run's keys during the scan, so a small run shuffles little data regardless of store size. Narrative columns
    are shuffled only for rows that may have a key conflict.
    """
    key = list(config.event_key)
    is_known = isnotnull("aircraft_id")
    in_fleet = col("fleet_type").eqNullSafe(config.fleet_type)
    incoming_keys = resolved.filter(is_known & in_fleet).select(*ROW_ID, *key)
    existing_keys = materialize(
        stored.filter(may_share_key(incoming_keys, key)).select("source_file", *key)
    )
    already_loaded = (
        incoming_keys.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy("source_file", *key)
        .agg(
            F.min("row_no").alias("row_no"),
            bool_or(isnull("row_no")).alias("is_loaded"),
        )
        .filter(col("is_loaded"))
    )
    flagged = (
        flag_new_rows(existing_keys, incoming_keys, key, ROW_ID)
        .drop(*key)
        .join(already_loaded.drop(*key), ROW_ID, "left")
    )
    is_unique_insert = (
        (count("*").over(Window.partitionBy(*ROW_ID)) == 1)
        & col("is_new")
        & isnull("is_loaded")
    )
    conflicts = materialize(
        flagged.withColumn("won", is_unique_insert).filter(~col("won")).drop("won")
    )
    candidates, conflict_free = split_by_bloom_filter(resolved, conflicts, ROW_ID)
    flagged_events = candidates.join(conflicts, ROW_ID, "left").unionByName(
        conflict_free, allowMissingColumns=True
    )
    outcome = (
        when(~is_known, "unknown_aircraft")
        .when(~in_fleet, "out_of_scope")
        .when(col("is_loaded"), "already_loaded")
        .when(~col("is_new"), "duplicate")
        .otherwise("inserted")
    )
    return flagged_events.select(
        *CANONICAL_FIELDS, "aircraft_id", outcome.alias("outcome")
    )


def _build_new_events(outcomes: DataFrame, config: Rules, version: int) -> DataFrame:
    return outcomes.filter(col("outcome") == "inserted").withColumns(
        {
            "event_id": generate_record_id("EV", version, *config.event_key),
            "name": generate_record_id("DT", version, *config.event_key),
            "airline": config.feeds.choose(lambda feed: feed.airline),
            "chargeable": lit(False),
        }
    )


def format_reject_reason() -> Column:
    """Return the ledger error message for a rejected outcome, or null for other outcomes."""
    duplicate_error = compose(
        "FAIL - DUPLICATED - AIRCRAFT THAT STARTED EVENT AT ",
        col("start_date"),
        " ALREADY EXISTS",
    )
    outcome = col("outcome")
    return when(outcome == "unknown_aircraft", "AC REGISTER DOES NOT EXIST").when(
        outcome == "duplicate", duplicate_error
    )


def _build_rejects(run: StagedRun) -> DataFrame:
    has_no_rows = isnull("has_rows")
    missing_columns = array_join("missing_columns", "; ")
    file_error = (
        when(
            array_size("missing_columns") > 0,
            compose(col("reason"), ": ", missing_columns),
        )
        .when(has_no_rows & ~col("present"), "file_missing")
        .when(has_no_rows & run.deliveries.must_have_rows, "unreadable")
        .otherwise(col("reason"))
    )
    file_rejects = run.files.select("source_file", file_error.alias("error"))
    return (
        file_rejects.union(run.outcomes.select("source_file", format_reject_reason()))
        .dropna()
        .distinct()
    )


def summarise_run(outcomes: DataFrame, rejects: DataFrame, feeds: Feeds) -> DataFrame:
    """Return counts and a status for each feed, even one with no files, and for ``all``. Any reject fails the run."""
    all_feeds = outcomes.sparkSession.range(1, numPartitions=1).select(
        explode(lit(feeds.names)).alias("feed")
    )
    row_counts = outcomes.groupBy("feed", "outcome").agg(count("*").alias("rows"))
    rejected_files = rejects.select("source_file").distinct()
    file_counts = rejected_files.groupBy(feeds.route().alias("feed")).agg(
        count("*").alias("files")
    )
    status = (
        when(col("rejected_files") > 0, "failed")
        .when(col("event_rows") == 0, "up_to_date")
        .otherwise("sent")
    )
    return (
        all_feeds.unionByName(row_counts, allowMissingColumns=True)
        .unionByName(file_counts, allowMissingColumns=True)
        .withColumn("feed", explode(array_compact(array("feed", lit("all")))))
        .groupBy("feed")
        .agg(
            total("rows").alias("event_rows"),
            *(
                total(when(col("outcome") == name, col("rows"))).alias(name)
                for name in OUTCOMES
            ),
            total("files").alias("rejected_files"),
        )
        .withColumn("status", status)
    )


def _build_file_receipts(run: StagedRun, rejects: DataFrame) -> DataFrame:
    """Build a receipt with row counts and reject status for each file that the run processed."""
    tables_by_kind = {
        "taken": run.files.select("source_file"),
        "offered": conform_to_schema(
            run.deliveries.files, record(source_file=STRING, folder_month=DATE)
        ),
        "row": run.outcomes.select("source_file", "outcome"),
        "reject": rejects,
    }
    metadata_columns = {
        "feed": run.rules.feeds.route(),
        "reference_month": reference_month(col("source_file")),
        "taken_on": lit(run.rules.window.today),
        "version": lit(run.draft.version),
    }
    return (
        union_tables(tables_by_kind, "kind")
        .groupBy("source_file")
        .agg(
            bool_or(col("kind") == "taken").alias("taken"),
            F.max("folder_month").alias("folder_month"),
            count("outcome").alias("event_rows"),
            count_if(col("outcome") == "inserted").alias("inserted"),
            bool_or(isnotnull("error")).alias("rejected"),
        )
        .filter(col("taken"))
        .withColumns(metadata_columns)
    )


def list_run_files(store: Store, deliveries: Deliveries, config: Rules) -> DataFrame:
    """List the files that a run would process, in the format returned by ``select_files_for_run``."""
    run_files = select_files_for_run(
        deliveries.files, open_rejects(store), config.window
    )
    if not deliveries.retries_rejects:
        run_files = run_files.filter(col("present"))
    if config.skip_seen:
        failed_before = col("origin") != "scan"
        unprocessed = exclude_processed_files(
            run_files.filter(~failed_before), file_history(store)
        )
        run_files = run_files.filter(failed_before).unionByName(
            unprocessed.drop("file_key")
        )
    return run_files


def stage_events(
    store: Store,
    deliveries: Deliveries,
    match_source: DataFrame | MatchTables,
    config: Rules,
    outcomes_path: str | None = None,
) -> StagedRun:
    """Run the first ingest phase: validate the files, assign each row an outcome and stage the new events.

    The rows and their outcomes are written to a scratch table, at ``outcomes_path`` if provided.
    """
    run_files = list_run_files(store, deliveries, config)
    sheet_rows = deliveries.sheet_rows(run_files)
    inspected = inspect_files(sheet_rows, config.feeds).withColumn(
        "has_rows", lit(True)
    )
    files = materialize(run_files.join(inspected, "source_file", "left"))

    if not isinstance(match_source, MatchTables):
        match_source = filter_in_scope(match_source, config.feeds, scope=config.scope)
    events = build_loadable_events(sheet_rows, match_source, config.feeds, files)
    resolved = materialize(resolve_aircraft(events, store.read("aircraft")))

    draft = store.draft()
    outcomes = materialize(
        assign_outcomes(resolved, store.read("downtime_events"), config), outcomes_path
    )
    draft.append("downtime_events", _build_new_events(outcomes, config, draft.version))
    return StagedRun(draft, deliveries, config, files, outcomes)


def complete_run(
    run: StagedRun, run_at: datetime | None = None, marks: Markers | None = None
) -> None:
    """Run the second ingest phase: write the ledger, quarantine, history, receipts and log, then publish the draft.

    Only each row's id, key and outcome are saved, so that reprocessing a file does not duplicate narrative text.
    """
    draft, store = run.draft, run.draft.store
    rejects = ledger = _build_rejects(run)
    quarantine = get_invalid_files(run.files)
    if not run.deliveries.retries_rejects:
        ledger = delete_by_key(
            open_rejects(store), run.files, ["source_file"]
        ).unionByName(rejects)
        quarantine = delete_by_key(
            store.read("quarantined_files"), run.files, ["source_file"]
        ).unionByName(quarantine)
    logged_at = lit((run_at or datetime.now()).isoformat()).cast("timestamp_ntz")
    summary = summarise_run(run.outcomes, rejects, run.rules.feeds).withColumn(
        "run_at", logged_at
    )
    run_concurrently(
        store.spark,
        lambda: draft.replace("reject_ledger", ledger),
        lambda: draft.replace("quarantined_files", quarantine),
        lambda: extend_history(draft, run.files.filter(col("origin") != "retry")),
        lambda: draft.append(
            "ingest_outcomes", run.outcomes.withColumn("version", lit(draft.version))
        ),
        lambda: draft.append("file_receipts", _build_file_receipts(run, rejects)),
        lambda: draft.append("run_log", summary),
    )
    store.publish(draft, marks)


def ingest(
    store: Store,
    deliveries: Deliveries,
    match_source: DataFrame | MatchTables,
    config: Rules,
    run_at: datetime | None = None,
    marks: Markers | None = None,
) -> DataFrame:
    """Run both ingest phases and return every event row with its ``aircraft_id`` and ``outcome``.

    ``match_source`` is either the interruptions table, to recompute matches, or saved match tables, to preserve
    manual edits. Stored events are never rewritten, and a bad row or file never causes another to fail.
    """
    outcomes_path = new_scratch_path(store.spark)
    with scratch_scope(store.spark):
        run = stage_events(store, deliveries, match_source, config, outcomes_path)
        complete_run(run, run_at, marks)
    return run.outcomes


def ingest_period(
    store: Store,
    root: str,
    match_source: DataFrame | MatchTables,
    config: Rules,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Ingest the run window's months, listing only their folders under ``root``, and return a receipt per file."""
    ingest(
        store,
        Deliveries.from_month_folders(store, root, config, zone),
        match_source,
        config,
    )
    return (
        store.read("file_receipts")
        .filter(col("version") == store.version)
        .drop("taken_on", "version")
    )


def register_aircraft(store: Store, aircraft: DataFrame) -> None:
    """Upsert aircraft into the fleet register by id. The next retry loads their events.

    Nulls never overwrite values, and rows without an id are ignored. From then on the register is kept in the store.
    """
    valid_rows = conform_to_schema(aircraft, SCHEMAS["aircraft"]).filter(
        isnotnull("aircraft_id")
    )
    updates = keep_first(valid_rows, ["aircraft_id"], ["registration", "fleet_type"])
    draft = store.draft()
    draft.replace(
        "aircraft", upsert_by_key(store.read("aircraft"), updates, "aircraft_id")
    )
    store.publish(draft)


def get_loaded_rows(store: Store) -> DataFrame:
    """Return the key and source row id of every event inserted by any run."""
    return (
        store.read("ingest_outcomes")
        .filter(col("outcome") == "inserted")
        .select(*Rules.event_key, *ROW_ID)
    )


def flag_recovered_rows(store: Store) -> DataFrame:
    """Return the loaded rows, flagging as ``recovered`` those previously rejected for an unknown aircraft."""
    rejected = store.read("ingest_outcomes").filter(
        col("outcome") == "unknown_aircraft"
    )
    flagged = flag_members(get_loaded_rows(store), rejected, ROW_ID, "recovered")
    return flagged.select(*Rules.event_key, "recovered", *ROW_ID)


def ingest_events(
    spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Ingest the delivered sheets, and return every event row with its aircraft and outcome."""
    drop_files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{data_dir}/drop_files.parquet"
    )
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    store = create_temp_store(spark, data_dir)
    return ingest(
        store,
        Deliveries.from_tables(drop_files, sheet_rows),
        interruptions,
        Rules(window),
    )


def reject_ledger(
    spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run an ingest, and return the reject ledger: the files that the next run will retry, with their errors."""
    drop_files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{data_dir}/drop_files.parquet"
    )
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    store = create_temp_store(spark, data_dir)
    ingest(
        store,
        Deliveries.from_tables(drop_files, sheet_rows),
        interruptions,
        Rules(window),
    )
    return store.read("reject_ledger")


def run_summary(
    spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run an ingest, and return the run log: counts and a status per feed and overall."""
    drop_files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{data_dir}/drop_files.parquet"
    )
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    store = create_temp_store(spark, data_dir)
    ingest(
        store,
        Deliveries.from_tables(drop_files, sheet_rows),
        interruptions,
        Rules(window),
    )
    return store.read("run_log").drop("run_at")
