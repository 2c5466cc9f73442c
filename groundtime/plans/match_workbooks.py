"""Export saved matches to xlsx workbooks for analyst review, and import the corrections.

Matches for each feed and month are written to ``<feed>/<YYYY-MM>/matches-0.xlsx``, with more parts if a sheet fills up.
The ``INTER`` sheet holds interruptions, and ``PIREP`` holds pilot reports for feeds that send them. Analysts delete
incorrect rows, and add a match by filling in its ``source_file``, ``row_no`` and ``match_id``.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from groundtime.feeds.airlines import BUILT_IN
from groundtime.feeds.events import event_rows
from groundtime.feeds.matching import MatchTables
from groundtime.feeds.spec import Feeds
from groundtime.functions.identifiers import canonical_id
from groundtime.functions.paths import reference_month
from groundtime.functions.text import compose, first_match, non_blank, trimmed
from groundtime.functions.timing import parse_date
from groundtime.operators.joins import lookup_join
from groundtime.operators.shaping import union_tables
from groundtime.operators.sheets import bind_columns, find_headers
from groundtime.plans.correlate import (
    FEED_MONTH_KEY,
    correlate,
    save_matches,
    load_matches,
)
from groundtime.runtime.folders import Folder
from groundtime.runtime.scratch import materialize, create_scratch_folder
from groundtime.schemas import ROW_ID, SCHEMAS
from groundtime.sources.dropzone import list_files
from groundtime.sources.store import Store, create_temp_store
from groundtime.sources.workbook_sink import (
    MOST_DATA_ROWS,
    WorkbookLayout,
    write_grouped_workbooks,
)
from groundtime.sources.workbooks import read_workbooks

SHEET_NAMES = ("INTER", "PIREP")
# Default rule for a match that an analyst added without specifying one.
MANUAL_RULE = "manual"

_ID_COLUMNS = ["row_no", "match_id"]
_EVENT_KEYS = ["event_date", "registration", "ata_key", "log_number"]
_TEXT_COLUMNS = ["event_text", "event_action", "matched_description", "matched_action"]
COLUMNS = ["source_file", *_ID_COLUMNS, "rule", *_EVENT_KEYS, *_TEXT_COLUMNS]

_WORKBOOK_PATH_PATTERN = r"\A([^/]+)/(\d{4}-\d\d)/matches-(0|[1-9]\d{0,8})\.xlsx\z"


class WorkbookReadResult(NamedTuple):
    """The ``matches`` read from a workbook folder, and one receipt per feed and month with a nullable ``error``."""

    matches: DataFrame
    receipts: DataFrame


def _filter_correlated_feeds(feeds: Feeds) -> Feeds:
    return feeds.having(lambda feed: feed.match_rules or feed.pilot_reports)


def _get_feed_sheet_names(feeds: Feeds) -> Column:
    return feeds.choose(
        lambda feed: SHEET_NAMES if feed.pilot_reports else SHEET_NAMES[:1],
        lambda names: lit(list(names)),
    )


def _filter_by_month(df: DataFrame, month: date | None) -> DataFrame:
    return df.filter(col("reference_month") == month.replace(day=1)) if month else df


def _list_match_workbooks(
    spark: SparkSession, folder: str, month: date | None, feeds: Feeds
) -> DataFrame:
    """List the match workbooks in a folder, with the feed, month and ``part`` parsed from each path."""
    feed, year_month, part = (
        first_match("source_file", _WORKBOOK_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    path_columns = {
        "feed": feed,
        "reference_month": year_month.try_cast("date"),
        "part": part.cast("long"),
    }
    files = list_files(spark, folder).withColumns(path_columns)
    return _filter_by_month(
        files.filter(feeds.includes_row() & isnotnull("reference_month")), month
    )


def write_match_workbooks(
    store: Store,
    sheet_rows: DataFrame,
    folder: str,
    month: date | None = None,
    feeds: Feeds = BUILT_IN,
    rows_per_sheet: int = MOST_DATA_ROWS,
) -> DataFrame:
    """Write the saved matches for one month or all months, with their event keys and text. Return the files written.

    IDs are written as text because spreadsheet numbers have only 15 digits of precision. A rerun overwrites the
    workbooks for the feeds and months it covers, including any edits, and leaves other files untouched. Files are
    never deleted: a stale workbook is overwritten with one that has no matches.
    """
    spark = store.spark
    feeds = _filter_correlated_feeds(feeds)
    matches = _filter_by_month(
        union_tables(dict(zip(SHEET_NAMES, load_matches(store))), "sheet"), month
    ).filter(feeds.includes_row())
    if month:
        sheet_rows = sheet_rows.filter(
            reference_month(col("source_file")) == month.replace(day=1)
        )
    events = event_rows(sheet_rows, feeds).select(
        *ROW_ID, *_EVENT_KEYS, col("action_text").alias("event_action")
    )
    string_ids = {name: col(name).cast("string") for name in _ID_COLUMNS}
    export_rows = (
        lookup_join(matches, events, ROW_ID)
        .withColumn("place", struct("source_file", *_ID_COLUMNS))
        .withColumns(string_ids)
    )

    existing_workbooks = None
    if Folder(spark, folder).names():
        correlated_months = store.read("correlated_months")
        existing_workbooks = _list_match_workbooks(spark, folder, month, feeds).join(
            correlated_months, FEED_MONTH_KEY, "left_semi"
        )
    path = format_string(
        "%s/%s/matches-%d.xlsx",
        "feed",
        date_format("reference_month", "yyyy-MM"),
        "part",
    )
    layout = WorkbookLayout(FEED_MONTH_KEY, path, _get_feed_sheet_names(feeds))
    return write_grouped_workbooks(
        export_rows,
        folder,
        COLUMNS,
        layout,
        ["place"],
        rows_per_sheet,
        existing_workbooks,
    )


def _parse_sheet_rows(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the data rows below ``headers``, tagging each with its source ``workbook`` and ``line`` number."""
    cell_columns = [f"_{name}" for name in COLUMNS]

    def bind_sheet_columns(sheet: str) -> DataFrame:
        rows, sheet_headers = (
            df.filter(col("sheet") == sheet) for df in (sheet_rows, headers)
        )
        bound_rows = bind_columns(
            rows, sheet_headers, cell_columns, lit(COLUMNS), carry=FEED_MONTH_KEY
        )
        return bound_rows.toDF("workbook", "line", *FEED_MONTH_KEY, *COLUMNS)

    return union_tables(
        {sheet: bind_sheet_columns(sheet) for sheet in SHEET_NAMES}, "sheet"
    ).withColumns(
        {
            **{
                name: canonical_id(trimmed(name)).try_cast("long")
                for name in _ID_COLUMNS
            },
            **{name: non_blank(col(name)) for name in _TEXT_COLUMNS},
            "rule": coalesce(trimmed("rule"), lit(MANUAL_RULE)),
            "event_date": parse_date(trimmed("event_date")),
        }
    )


def read_match_workbooks(
    spark: SparkSession, folder: str, month: date | None = None, feeds: Feeds = BUILT_IN
) -> WorkbookReadResult:
    """Read the workbooks for one month or all months, resolving sheets and columns by name. Other files are ignored.

    A feed and month gets an ``error`` if any of its workbooks is corrupt, lacks a sheet or column, or has a row
    with missing IDs or from another feed or month. A gap in the part numbers is also an error.
    """
    feeds = _filter_correlated_feeds(feeds)
    files = materialize(_list_match_workbooks(spark, folder, month, feeds))
    sheet_rows, corrupt_files = read_workbooks(folder, files, SHEET_NAMES)
    missing_columns = array_join(array_except(lit(COLUMNS), "column_names"), ", ")
    header_error = when(
        isnull("column_names"), compose("no sheet ", col("sheet"), " with a header")
    ).when(
        missing_columns != "",
        compose("no column ", missing_columns, " in ", col("sheet")),
    )
    headers = materialize(
        files.withColumn("sheet", explode(_get_feed_sheet_names(feeds)))
        .join(
            find_headers(sheet_rows, ["source_file", "sheet"]),
            ["source_file", "sheet"],
            "left",
        )
        .join(corrupt_files, "source_file", "left")
        .withColumn(
            "error", concat("source_file", lit(": "), coalesce("error", header_error))
        )
    )
    parsed_rows = materialize(
        _parse_sheet_rows(sheet_rows, headers.filter(isnull("error")))
    )

    is_same_feed_month = (feeds.route() == col("feed")) & (
        reference_month(col("source_file")) == col("reference_month")
    )
    row_error = when(
        isnull("row_no") | isnull("match_id"),
        "row_no and match_id must be whole numbers",
    ).when(
        ~is_same_feed_month.eqNullSafe(True),
        "source_file is not of this feed and month",
    )
    error_with_location = concat(
        format_string("%s: %s line %d: ", "workbook", "sheet", "line"), row_error
    )
    workbook_count = count_if(col("sheet") == SHEET_NAMES[0])
    missing_part_error = when(workbook_count <= F.max("part"), "a workbook is missing")
    receipts = (
        parsed_rows.select(*FEED_MONTH_KEY, "line", error_with_location.alias("error"))
        .unionByName(
            headers.select(*FEED_MONTH_KEY, "sheet", "part", "error"),
            allowMissingColumns=True,
        )
        .groupBy(FEED_MONTH_KEY)
        .agg(
            workbook_count, count("line"), coalesce(F.min("error"), missing_part_error)
        )
        .toDF(*FEED_MONTH_KEY, "workbooks", "matches", "error")
    )
    return WorkbookReadResult(
        parsed_rows.select(
            *ROW_ID,
            "sheet",
            "match_id",
            *FEED_MONTH_KEY,
            "rule",
            *_EVENT_KEYS,
            *_TEXT_COLUMNS,
        ),
        receipts,
    )


def save_match_workbooks(
    store: Store, folder: str, month: date | None = None, feeds: Feeds = BUILT_IN
) -> WorkbookReadResult:
    """Overwrite the saved matches for each feed and month from its workbooks, even if empty. Return what was read.

    Other months are unchanged. Those with an ``error`` are skipped, since a partial import would delete the
    remaining matches. Duplicate rows are saved only once.
    """
    matches, receipts = read_match_workbooks(store.spark, folder, month, feeds)
    receipts = materialize(receipts)
    valid_feed_months = receipts.filter(isnull("error")).select(FEED_MONTH_KEY)
    valid_matches = lookup_join(
        matches, valid_feed_months, FEED_MONTH_KEY, "left_semi"
    ).distinct()
    match_tables = MatchTables(
        *(valid_matches.filter(col("sheet") == sheet) for sheet in SHEET_NAMES)
    )
    save_matches(store, match_tables, valid_feed_months, by_hand=True)
    return WorkbookReadResult(matches, receipts)


def export_match_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate events, export the matches to workbooks, re-import them unedited and return the imported matches."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    store = create_temp_store(spark, data_dir)
    folder = create_scratch_folder(spark, "matches")
    correlate(store, sheet_rows, interruptions)
    write_match_workbooks(store, sheet_rows, folder)
    return save_match_workbooks(store, folder).matches
