"""Canonical events: one schema for all feeds, enriched with matches and cause shares."""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from groundtime.feeds import matching
from groundtime.feeds.airlines import BUILT_IN
from groundtime.feeds.binding import PILOT_REPORTS_LAYOUT
from groundtime.feeds.blocks import HAS_BLOCKS, aggregate_blocks, extract_cause_rows
from groundtime.feeds.events import event_rows, pilot_reports
from groundtime.feeds.matching import MatchTables
from groundtime.feeds.spec import Feed, Feeds
from groundtime.functions.text import non_blank, rich_text
from groundtime.operators.bloom import split_by_bloom_filter
from groundtime.operators.ordered import keep_first
from groundtime.runtime.scratch import materialize, materialize_all
from groundtime.schemas import CANONICAL_FIELDS, ROW_ID, SHARE_FIELDS

# Joins events to their matching records in another table.
Matcher = Callable[[DataFrame, DataFrame, Feeds], DataFrame]

# Columns added by matching and block aggregation, with the types used to null-fill them when missing.
_REPORT_DETAILS = {
    "report_row_no": "long",
    "report_cause": "string",
    "report_action": "string",
}
_DETAILS = {
    "problem_id": "long",
    **_REPORT_DETAILS,
    **dict.fromkeys(SHARE_FIELDS, "double"),
    "comments": "string",
}
# Default source column for each narrative, unless the feed overrides it in ``compose``.
_NARRATIVE_CELLS = {
    "event_description": "event_text",
    "action_description": "action_text",
}


def _join_event_details(
    events: DataFrame, detail_dfs: list[DataFrame], feeds: Feeds
) -> DataFrame:
    """Left-join the detail tables to the events, then derive the canonical fields.

    Every join is on ``ROW_ID``, so the narratives are shuffled only once and without skew.
    """
    joined = reduce(
        lambda acc, detail_df: acc.join(detail_df, ROW_ID, "left"), detail_dfs, events
    )
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in _DETAILS.items()
        if name not in joined.columns
    }

    def compose_field(name: str) -> Column:
        default = (
            non_blank(col(_NARRATIVE_CELLS[name]))
            if name in _NARRATIVE_CELLS
            else col(name)
        )
        value = feeds.choose(
            lambda feed: feed.compose.get(name),
            lambda formula: formula() if formula else default,
        )
        return rich_text(value) if name in _NARRATIVE_CELLS else value

    fields = dict.fromkeys(
        [*_NARRATIVE_CELLS, *(name for feed in feeds for name in feed.compose)]
    )
    derived_columns = {"problem_id": col("problem_id").cast("string")} | {
        name: compose_field(name) for name in fields
    }
    return (
        joined.withColumns(missing_columns)
        .withColumns(derived_columns)
        .select(*CANONICAL_FIELDS, "report_row_no")
    )


def _extract_sheet_tables(
    sheet_rows: DataFrame, feeds: Feeds, files: DataFrame | None, with_reports: bool
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(name, DataFrame)`` for ``events`` and, where applicable, ``blocks`` and pilot ``reports``."""
    if feeds.having(HAS_BLOCKS):
        yield "blocks", aggregate_blocks(extract_cause_rows(sheet_rows, feeds, files))
    yield "events", event_rows(sheet_rows, feeds, files)
    if with_reports and feeds.having(PILOT_REPORTS_LAYOUT):
        yield "reports", pilot_reports(sheet_rows, feeds)


def _enrich_with_new_matches(
    sheet_rows: DataFrame,
    interruptions: DataFrame | None,
    feeds: Feeds,
    files: DataFrame | None,
    interruption_matcher: Matcher,
    report_matcher: Matcher,
) -> DataFrame:
    extracted = _extract_sheet_tables(sheet_rows, feeds, files, with_reports=True)
    # Each matcher rescans the events. Materializing them first limits those scans to a few key columns.
    tables = (
        materialize_all(extracted)
        if interruptions is not None or feeds.having(PILOT_REPORTS_LAYOUT)
        else dict(extracted)
    )
    events = tables.pop("events")
    if interruptions is not None:
        tables["problems"] = interruption_matcher(events, interruptions, feeds).select(
            *ROW_ID, "problem_id"
        )
    if "reports" in tables:
        matches = report_matcher(events, tables["reports"], feeds)
        tables["reports"] = matches.select(
            *ROW_ID, "report_row_no", "cause", "action"
        ).toDF(*ROW_ID, *_REPORT_DETAILS)
    return _join_event_details(events, list(tables.values()), feeds)


def _enrich_with_saved_matches(
    sheet_rows: DataFrame, matches: MatchTables, feeds: Feeds, files: DataFrame | None
) -> DataFrame:
    tables = dict(_extract_sheet_tables(sheet_rows, feeds, files, with_reports=False))
    problem_ids = matches.interruptions.groupBy(ROW_ID).agg(
        F.min("match_id").alias("problem_id")
    )
    reports = matches.pilot_reports.select(
        *ROW_ID, "match_id", "matched_description", "matched_action"
    )
    first_reports = keep_first(
        reports.toDF(*ROW_ID, *_REPORT_DETAILS), ROW_ID, ["report_row_no"]
    )
    return _join_event_details(
        tables.pop("events"), [problem_ids, first_reports, *tables.values()], feeds
    )


def get_supplied_columns(feed: Feed) -> list[str]:
    """Return the output columns of ``build_enriched_events`` that a feed can populate."""
    common_columns = {
        *ROW_ID,
        "reference_month",
        "start_time",
        "release_time",
        "downtime_hours",
        *_NARRATIVE_CELLS,
    }
    supplied = common_columns | {*feed.events.columns, *feed.compose}
    if feed.match_rules:
        supplied.add("problem_id")
    if feed.pilot_reports:
        supplied.add("report_row_no")
    if feed.causes:
        supplied |= {*SHARE_FIELDS, "comments"}
    return [name for name in (*CANONICAL_FIELDS, "report_row_no") if name in supplied]


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate each file's events on all columns except ``row_no``, keeping the lowest ``row_no``.

    Only rows that a Bloom filter flags as possible duplicates are shuffled for a full comparison.
    """
    dedup_columns = [name for name in events.columns if name != "row_no"]
    hashed = materialize(events.withColumn("_hash", xxhash64(*dedup_columns)))
    candidates, unique_rows = split_by_bloom_filter(
        hashed, hashed.groupBy("_hash").count().filter(col("count") > 1), ["_hash"]
    )
    # Group by the hash first to avoid comparing narratives if the aggregation spills and falls back to sorting.
    deduplicated = candidates.groupBy("_hash", *dedup_columns).agg(
        F.min("row_no").alias("row_no")
    )
    return unique_rows.unionByName(deduplicated).select(events.columns)


def build_enriched_events(
    sheet_rows: DataFrame,
    interruptions: DataFrame | None,
    feeds: Feeds = BUILT_IN,
    files: DataFrame | None = None,
) -> DataFrame:
    """Build canonical events with one row per combination of matched interruption and pilot report.

    ``interruptions`` is the output of ``interruptions.filter_in_scope``. An unmatched event produces one row.
    """
    matchers = (matching.match_interruptions, matching.match_reports)
    return _enrich_with_new_matches(sheet_rows, interruptions, feeds, files, *matchers)


def build_loadable_events(
    sheet_rows: DataFrame,
    match_source: DataFrame | MatchTables,
    feeds: Feeds = BUILT_IN,
    files: DataFrame | None = None,
) -> DataFrame:
    """Build deduplicated canonical events for loading, each with its lowest problem id and first pilot report.

    ``match_source`` is either the in-scope interruptions, from which matches are recomputed, or saved
    match tables, which are used as is, including any manual edits.
    """
    if isinstance(match_source, MatchTables):
        events = _enrich_with_saved_matches(sheet_rows, match_source, feeds, files)
    else:
        events = _enrich_with_new_matches(
            sheet_rows,
            match_source,
            feeds,
            files,
            matching.problem_id_range,
            matching.first_report,
        )
    return deduplicate_events(events.drop("report_row_no"))
