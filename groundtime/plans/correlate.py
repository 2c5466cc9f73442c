"""The correlate job: match delivered events to interruptions and pilot reports, and save the results.

Matches are appended with the store version that wrote them, along with the feeds and months that the run
covered. Readers use the latest version for each feed and month, so a rerun replaces exactly the ones it
covers, even if it no longer finds any matches. Manual inserts and deletes are also recorded in
``match_corrections``, so that a rerun can pick up late-arriving interruptions without losing analysts' edits.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, date_format, lit

from groundtime.feeds.airlines import BUILT_IN
from groundtime.feeds.binding import PILOT_REPORTS_LAYOUT, inspect_files
from groundtime.feeds.events import event_rows, pilot_reports
from groundtime.feeds.interruptions import Scope, filter_in_scope
from groundtime.feeds.matching import (
    MATCH_COLUMNS,
    MatchTables,
    to_match_table,
    match_interruptions,
    match_reports,
)
from groundtime.feeds.spec import Feeds
from groundtime.functions.paths import reference_month
from groundtime.operators.changes import DELETED, INSERTED, filter_by_parents
from groundtime.operators.joins import lookup_join
from groundtime.operators.ordered import keep_first
from groundtime.operators.shaping import union_tables
from groundtime.runtime.scratch import (
    materialize,
    materialize_all,
    scratch_scope,
    run_concurrently,
)
from groundtime.schemas import MATCHES, ROW_ID, SCHEMAS
from groundtime.sources.store import Markers, Store, create_temp_store
from groundtime.sources.tables import LOSSLESS_CSV, empty_table
from groundtime.sources.workbook_sink import MOST_DATA_ROWS

# Matches are saved and replaced at this granularity.
FEED_MONTH_KEY = ["feed", "reference_month"]

_MATCH_TABLE_NAMES = ("interruption_matches", "pilot_report_matches")
_MATCH_KEY = ["match_table", *ROW_ID, "match_id"]


def find_matches(
    sheet_rows: DataFrame,
    interruptions: DataFrame,
    feeds: Feeds = BUILT_IN,
    files: DataFrame | None = None,
) -> MatchTables:
    """Build both match tables from the delivered sheets and in-scope interruptions. See ``bind_rows`` for ``files``."""
    inputs = {
        "events": event_rows(sheet_rows, feeds, files).select(
            *MATCH_COLUMNS, "event_text"
        )
    }
    if feeds.having(PILOT_REPORTS_LAYOUT):
        inputs["reports"] = pilot_reports(sheet_rows, feeds)
    inputs = materialize_all(inputs.items())

    def build_interruption_matches() -> DataFrame:
        pairs = match_interruptions(inputs["events"], interruptions, feeds)
        return to_match_table(pairs, "problem_id", "problem_text", "action_text")

    def build_report_matches() -> DataFrame:
        if "reports" not in inputs:
            return empty_table(sheet_rows.sparkSession, "pilot_report_matches").drop(
                "version"
            )
        pairs = match_reports(inputs["events"], inputs["reports"], feeds)
        return to_match_table(pairs, "report_row_no", "cause", "action")

    return MatchTables(
        *run_concurrently(
            sheet_rows.sparkSession, build_interruption_matches, build_report_matches
        )
    )


def load_matches(store: Store) -> MatchTables:
    """Load the latest saved matches for each feed and month."""
    latest_versions = (
        store.read("correlated_months")
        .groupBy(FEED_MONTH_KEY)
        .agg(F.max("version").alias("version"))
    )

    def read_latest(table: str) -> DataFrame:
        df = store.read(table)
        return (
            lookup_join(df, latest_versions, [*FEED_MONTH_KEY, "version"], "left_semi")
            .select(df.columns)
            .drop("version")
        )

    return MatchTables(*map(read_latest, _MATCH_TABLE_NAMES))


def _union_match_tables(matches: MatchTables) -> DataFrame:
    return union_tables(dict(zip(_MATCH_TABLE_NAMES, matches)), "match_table").select(
        "match_table", *MATCHES.names
    )


def _diff_matches(
    saved: MatchTables, edited: MatchTables, coverage: DataFrame
) -> DataFrame:
    """Return the matches deleted or inserted for the feeds and months in ``coverage``."""
    old = lookup_join(_union_match_tables(saved), coverage, FEED_MONTH_KEY, "left_semi")
    new = _union_match_tables(edited)
    return union_tables(
        {
            DELETED: old.join(new, _MATCH_KEY, "left_anti"),
            INSERTED: new.join(old, _MATCH_KEY, "left_anti"),
        },
        "action",
    )


def apply_corrections(matches: MatchTables, corrections: DataFrame) -> MatchTables:
    """Apply the latest manual insert or delete for each match. Matches are compared by their ids only."""
    computed = _union_match_tables(matches)
    latest_corrections = keep_first(corrections, _MATCH_KEY, [-col("version"), "rule"])
    inserts = latest_corrections.filter(col("action") == INSERTED).select(
        computed.columns
    )
    corrected = computed.join(latest_corrections, _MATCH_KEY, "left_anti").unionByName(
        inserts
    )
    return MatchTables(
        *(
            corrected.filter(col("match_table") == table).select(MATCHES.names)
            for table in _MATCH_TABLE_NAMES
        )
    )


def save_matches(
    store: Store,
    matches: MatchTables,
    coverage: DataFrame | None = None,
    marks: Markers | None = None,
    by_hand: bool = False,
) -> None:
    """Replace the matches for the feeds and months in ``coverage``, which defaults to all that were correlated.

    To save manual edits, modify the result of ``load_matches`` and pass it here. If ``by_hand`` is set, the
    differences are appended to ``match_corrections``.
    """
    if coverage is None:
        coverage = (
            store.read("correlated_months")
            .select(FEED_MONTH_KEY)
            .union(matches.stacked().select(FEED_MONTH_KEY))
        )
    draft = store.draft()
    outputs = {
        **dict(zip(_MATCH_TABLE_NAMES, matches)),
        "correlated_months": coverage.distinct(),
    }
    if by_hand:
        outputs["match_corrections"] = _diff_matches(
            load_matches(store), matches, coverage.distinct()
        )
    versioned = {
        table: df.withColumn("version", lit(draft.version))
        for table, df in outputs.items()
    }
    run_concurrently(
        store.spark,
        *(partial(draft.append, table, df) for table, df in versioned.items()),
    )
    store.publish(draft, marks)


def write_match_sheets(store: Store, output_dir: str) -> None:
    """Write the current matches as CSV sheets for manual correction, one per feed and month.

    A sibling ``coverage`` directory lists the feeds and months covered, including those with no matches.
    """
    sheet_name = concat_ws("_", "feed", date_format("reference_month", "yyyy-MM"))
    for table, df in zip(_MATCH_TABLE_NAMES, load_matches(store)):
        sheets = (
            df.withColumn("sheet", sheet_name)
            .hint("rebalance", "sheet")
            .sortWithinPartitions("sheet", *ROW_ID)
        )
        writer = sheets.write.options(
            **LOSSLESS_CSV, maxRecordsPerFile=MOST_DATA_ROWS
        ).partitionBy("sheet")
        writer.csv(f"{output_dir}/{table}")
    coverage = store.read("correlated_months").select(FEED_MONTH_KEY).distinct()
    coverage.write.options(**LOSSLESS_CSV).csv(f"{output_dir}/coverage")


def save_match_sheets(store: Store, input_dir: str) -> None:
    """Replace the matches for the feeds and months that the corrected sheets cover. A malformed row aborts the save."""
    reader = store.spark.read.options(
        **LOSSLESS_CSV, enforceSchema=False, mode="FAILFAST", recursiveFileLookup=True
    )
    matches = MatchTables(
        *(reader.csv(f"{input_dir}/{table}", MATCHES) for table in _MATCH_TABLE_NAMES)
    )
    coverage = reader.csv(
        f"{input_dir}/coverage", matches.interruptions.select(FEED_MONTH_KEY).schema
    )
    with scratch_scope(store.spark):
        matches = MatchTables(*map(materialize, matches))
        if (
            uncovered := matches.stacked()
            .join(coverage, FEED_MONTH_KEY, "left_anti")
            .first()
        ):
            raise ValueError(
                f"The sheets do not cover feed {uncovered.feed} and month {uncovered.reference_month}."
            )
        save_matches(store, matches, coverage, by_hand=True)


def correlate(
    store: Store,
    sheet_rows: DataFrame,
    interruptions: DataFrame,
    month: date | None = None,
    feeds: Feeds = BUILT_IN,
    scope: Scope = Scope(),
    marks: Markers | None = None,
    keep_corrections: bool = False,
) -> None:
    """Match events for one reference month, or for all months, and save the results. Invalid files are skipped.

    ``keep_corrections`` reapplies the analysts' corrections for these files. Corrections are keyed by row number, so
    leave it disabled for a month in which a file was replaced by one with different rows.
    """
    feeds = feeds.having(lambda feed: feed.match_rules or feed.pilot_reports)
    if not feeds:
        return
    sheet_rows = sheet_rows.filter(feeds.route().isin(feeds.names))
    if month:
        sheet_rows = sheet_rows.filter(
            reference_month(col("source_file")) == month.replace(day=1)
        )

    with scratch_scope(store.spark):
        files = materialize(inspect_files(sheet_rows, feeds))
        matches = find_matches(
            sheet_rows,
            filter_in_scope(interruptions, feeds, month, scope),
            feeds,
            files,
        )
        if keep_corrections:
            corrections = filter_by_parents(
                store.read("match_corrections"), files, "source_file"
            )
            matches = apply_corrections(matches, materialize(corrections))
        save_matches(store, matches, files.select(FEED_MONTH_KEY).dropna(), marks)


def correlate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all feeds and months, and return the union of both saved match tables."""
    store = create_temp_store(spark, data_dir)
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    correlate(store, sheet_rows, interruptions)
    return load_matches(store).stacked()
