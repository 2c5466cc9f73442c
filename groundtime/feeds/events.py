"""Extract typed, cleaned events and pilot reports from the raw sheet rows of delivered files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from groundtime.feeds.airlines import BUILT_IN
from groundtime.feeds.binding import PILOT_REPORTS_LAYOUT, bind_rows, passes_row_filter
from groundtime.feeds.spec import Feeds
from groundtime.functions.identifiers import ata_key, canonical_id
from groundtime.functions.timing import (
    combine_date_time,
    seconds_between,
    split_timestamp,
    time_part,
)
from groundtime.schemas import ROW_ID

# Narratives and feed-specific fields are not trimmed.
_TRIMMED_FIELDS = (
    "registration",
    "station",
    "ata_chapter",
    "log_number",
    "record_identifier",
    "header",
    "flight_number",
    "start_date",
    "start_time",
    "release_date",
    "release_time",
    "duration",
)


def _date(feeds: Feeds, field: str) -> Column:
    return feeds.choose(lambda feed: feed.read_date, lambda parse: parse(col(field)))


def _time_text(feeds: Feeds, prefix: str) -> Column:
    """Return the raw start or release time, taken from the date cell if the feed has no time column."""
    return feeds.choose(
        lambda feed: f"{prefix}_time" in feed.events.columns,
        lambda has_time_column: (
            col(f"{prefix}_time")
            if has_time_column
            else time_part(col(f"{prefix}_date"))
        ),
    )


def _reported_duration_hours(feeds: Feeds) -> Column:
    return feeds.choose(
        lambda feed: feed.read_duration, lambda parse: parse(col("duration"))
    )


def _with_timing(df: DataFrame, feeds: Feeds) -> DataFrame:
    start = col("started_at")
    release = col("released_at")
    start_date, start_time = split_timestamp(start)
    release_date, release_time = split_timestamp(release)
    hours = when(isnull("duration"), seconds_between(start, release) / 3600).otherwise(
        _reported_duration_hours(feeds)
    )
    return (
        df.withColumn("event_date", _date(feeds, "start_date"))
        .withColumns(
            {
                "started_at": combine_date_time(
                    col("event_date"), _time_text(feeds, "start")
                ),
                "released_at": combine_date_time(
                    _date(feeds, "release_date"), _time_text(feeds, "release")
                ),
            }
        )
        .withColumns(
            {
                "start_date": start_date,
                "start_time": start_time,
                "release_date": release_date,
                "release_time": release_time,
                "downtime_hours": hours,
            }
        )
        .drop("duration", "started_at", "released_at")
    )


def event_rows(
    sheet_rows: DataFrame, feeds: Feeds = BUILT_IN, files: DataFrame | None = None
) -> DataFrame:
    """Return the events that pass their feed's row filter, with normalised identifiers and parsed timing fields.

    ``event_date`` is set from the start date even if the start time cannot be parsed, so the event
    can still be matched. Narratives and feed-specific fields are passed through unchanged.
    """
    df = bind_rows(sheet_rows, feeds, trim=_TRIMMED_FIELDS, files=files).filter(
        passes_row_filter(feeds)
    )
    normalised_ids = {
        "ata_key": ata_key("ata_chapter"),
        "log_number": canonical_id(col("log_number")),
        "flight_number": canonical_id(col("flight_number")),
    }
    narrative_fields = ("event_text", "action_text")
    missing_columns = {
        name: lit(None).cast("string")
        for name in narrative_fields
        if name not in df.columns
    }
    return _with_timing(df.withColumns(normalised_ids | missing_columns), feeds)


def find_unparseable_timing_cells(
    sheet_rows: DataFrame, feeds: Feeds = BUILT_IN
) -> DataFrame:
    """Return the non-empty date, time and duration cells that fail to parse, one row per event and ``field``.

    Only events that pass their feed's row filter are checked.
    """
    df = bind_rows(sheet_rows, feeds, trim=_TRIMMED_FIELDS).filter(
        passes_row_filter(feeds)
    )
    raw_and_parsed = {"duration": (col("duration"), _reported_duration_hours(feeds))}
    for prefix in ("start", "release"):
        raw_time = _time_text(feeds, prefix)
        raw_and_parsed[f"{prefix}_date"] = (
            col(f"{prefix}_date"),
            _date(feeds, f"{prefix}_date"),
        )
        raw_and_parsed[f"{prefix}_time"] = (
            raw_time,
            combine_date_time(lit("2000-01-01"), raw_time),
        )
    failures = (
        struct(lit(field).alias("field"), when(parsed.isNull(), raw).alias("cell"))
        for field, (raw, parsed) in raw_and_parsed.items()
    )
    return df.select(*ROW_ID, "feed", inline(array(*failures))).filter(
        isnotnull("cell")
    )


def pilot_reports(sheet_rows: DataFrame, feeds: Feeds = BUILT_IN) -> DataFrame:
    """Return the pilot reports (logbook entries) of feeds that provide them, with the join keys for matching."""
    report_feeds = feeds.having(PILOT_REPORTS_LAYOUT)
    df = bind_rows(
        sheet_rows,
        report_feeds,
        PILOT_REPORTS_LAYOUT,
        trim=("report_date", "registration"),
    )
    return df.filter(passes_row_filter(report_feeds, PILOT_REPORTS_LAYOUT)).select(
        "source_file",
        col("row_no").alias("report_row_no"),
        "feed",
        _date(report_feeds, "report_date").alias("report_date"),
        "registration",
        ata_key("ata_chapter").alias("ata_key"),
        "cause",
        "action",
    )
