"""Named queries for feed normalisation and matching over a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from groundtime.feeds import blocks
from groundtime.feeds.airlines import BUILT_IN, CORALUX
from groundtime.feeds.binding import (
    PILOT_REPORTS_LAYOUT,
    inspect_files,
    get_invalid_files,
)
from groundtime.feeds.canonical import (
    build_enriched_events,
    build_loadable_events,
    get_supplied_columns,
)
from groundtime.feeds.events import (
    event_rows,
    pilot_reports,
    find_unparseable_timing_cells,
)
from groundtime.feeds.interruptions import filter_in_scope
from groundtime.feeds.matching import DEFECT_KEY, match_interruptions, match_reports
from groundtime.feeds.spec import Feed, Feeds
from groundtime.operators.sheets import describe_sheets
from groundtime.runtime.scratch import materialize
from groundtime.schemas import ROW_ID, SCHEMAS
from groundtime.sources.store import create_temp_store
from groundtime.sources.tables import read_source


def _save_quarantine(files: DataFrame) -> DataFrame:
    store = create_temp_store(files.sparkSession)
    draft = store.draft()
    quarantined = draft.replace("quarantined_files", get_invalid_files(files))
    store.publish(draft)
    return quarantined


def _match_feed_interruptions(
    spark: SparkSession, data_dir: str, *feed_names: str
) -> DataFrame:
    feeds = BUILT_IN.only(*feed_names)
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    return match_interruptions(
        event_rows(sheet_rows, feeds), filter_in_scope(interruptions, feeds), feeds
    )


def _build_feed_events(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    feeds = BUILT_IN.only(feed_name)
    (feed,) = feeds
    interruptions = None
    if feed.match_rules:
        raw_interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
            f"{data_dir}/interruptions.parquet"
        )
        interruptions = filter_in_scope(raw_interruptions, feeds)
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    return build_enriched_events(sheet_rows, interruptions, feeds).select(
        get_supplied_columns(feed)
    )


def header_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's header row (skipping banner rows), normalised column names and data row count."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    return describe_sheets(sheet_rows)


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the files that fail their feed's layout validation, with the failure reason."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    return _save_quarantine(inspect_files(sheet_rows, BUILT_IN))


def feed_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that pass each feed's row filter, with cleaned registrations, ids, stations and ATA chapters."""
    location_columns = ["registration", "station", "ata_chapter", "ata_key"]
    reference_columns = ["log_number", "record_identifier", "header", "flight_number"]
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    events = event_rows(sheet_rows)
    return events.select(
        *ROW_ID, "feed", "reference_month", *location_columns, *reference_columns
    )


def event_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's start, release and downtime hours, parsed from its feed's format."""
    timing_columns = [
        "event_date",
        "start_date",
        "start_time",
        "release_date",
        "release_time",
        "downtime_hours",
    ]
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    return event_rows(sheet_rows).select(*ROW_ID, "feed", *timing_columns)


def pilot_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pilot reports from the delivered workbooks."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    return pilot_reports(sheet_rows)


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty date, time and duration cells that parse to null, for reporting back to the airline."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    return find_unparseable_timing_cells(sheet_rows)


def unusable_report_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files whose pilot report sheet is invalid even after header repair.

    Their events still load, without pilot report matches.
    """
    report_feeds = BUILT_IN.having(PILOT_REPORTS_LAYOUT)
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    sheet_rows = sheet_rows.filter(report_feeds.route().isin(report_feeds.names))
    return get_invalid_files(
        inspect_files(sheet_rows, report_feeds, PILOT_REPORTS_LAYOUT)
    )


def interruption_scan(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    airline: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Return distinct in-scope interruptions, optionally read from ``source`` or filtered by airline and month."""
    if source:
        raw_interruptions = read_source(spark, "interruptions", source)
    else:
        raw_interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
            f"{data_dir}/interruptions.parquet"
        )
    return filter_in_scope(
        raw_interruptions,
        BUILT_IN.having(lambda feed: airline in (None, feed.airline)),
        month,
    ).distinct()


def match_interruptions_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events to interruptions on date, registration and ATA chapter."""
    matches = _match_feed_interruptions(spark, data_dir, "ambra", "polderik")
    return matches.select(*ROW_ID, "problem_id", "feed", "reference_month", *DEFECT_KEY)


def match_interruptions_by_work_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events to interruptions on work-order number."""
    matches = _match_feed_interruptions(spark, data_dir, "vindskar")
    return matches.select(
        *ROW_ID,
        "problem_id",
        "reference_month",
        "work_order",
        "problem_text",
        "action_text",
    )


def match_interruptions_multi_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events to interruptions using either rule, and report which rule matched."""
    matches = _match_feed_interruptions(spark, data_dir, "firnhorn")
    return matches.select(
        *ROW_ID, "problem_id", "reference_month", "rule", "problem_text", "action_text"
    )


def match_pilot_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events to pilot reports from the same workbook."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    matches = match_reports(
        event_rows(sheet_rows, BUILT_IN.having(PILOT_REPORTS_LAYOUT)),
        pilot_reports(sheet_rows),
    )
    return matches.select(
        *ROW_ID, "report_row_no", "feed", "report_date", "cause", "action"
    )


def feed_ambra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Ambra's events with problem ids and the pilot report's action prepended to the resolution."""
    return _build_feed_events(spark, data_dir, "ambra")


def feed_vindskar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Vindskar's events with full registrations and problem ids matched by work order."""
    return _build_feed_events(spark, data_dir, "vindskar")


def feed_firnhorn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Firnhorn's events with fallback narratives, computed hours and problem ids matched by either rule."""
    return _build_feed_events(spark, data_dir, "firnhorn")


def feed_steppara(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each of Steppara's row blocks into one event with cause shares and a comment."""
    return _build_feed_events(spark, data_dir, "steppara")


def feed_polderik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Polderik's events for one aircraft type, with narratives built from remarks and pilot reports."""
    return _build_feed_events(spark, data_dir, "polderik")


def feed_zubrava(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscheduled events for Zubrava's three listed aircraft."""
    return _build_feed_events(spark, data_dir, "zubrava")


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from all feeds, joined to every matching interruption and pilot report rather than only the first."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    return build_enriched_events(sheet_rows, filter_in_scope(interruptions))


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events from all feeds in the canonical schema, at most one per source row."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    return build_loadable_events(sheet_rows, filter_in_scope(interruptions))


def custom_feed(spark: SparkSession, data_dir: str, feed: Feed = CORALUX) -> DataFrame:
    """Return the events of a user-defined feed, quarantining files that are missing a declared column."""
    feeds = Feeds([feed])
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    sheet_rows = sheet_rows.filter(feeds.route().isNotNull())
    files = materialize(inspect_files(sheet_rows, feeds))
    _save_quarantine(files)
    interruptions = None
    if feed.match_rules:
        raw_interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
            f"{data_dir}/interruptions.parquet"
        )
        interruptions = filter_in_scope(raw_interruptions, feeds)
    return build_enriched_events(sheet_rows, interruptions, feeds, files).select(
        get_supplied_columns(feed)
    )


def pivot_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean share of each downtime cause per aircraft, for each file with a block layout."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    return blocks.shares_by_aircraft(blocks.extract_cause_rows(sheet_rows))


def block_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each block has exactly one row per cause category in its sheet."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    return blocks.check_block_shapes(blocks.extract_cause_rows(sheet_rows))
