"""Reports on airline deliveries: timeliness, schema drift, data quality and match rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sequence,
    struct,
    upper,
)

from groundtime.feeds.airlines import BUILT_IN
from groundtime.feeds.binding import inspect_files
from groundtime.feeds.events import event_rows, pilot_reports
from groundtime.feeds.interruptions import filter_in_scope
from groundtime.feeds.matching import (
    DEFECT_KEY,
    MATCH_COLUMNS,
    first_report,
    problem_id_range,
    find_unmatched_interruptions,
)
from groundtime.feeds.spec import Feeds
from groundtime.functions.timing import month_spine
from groundtime.operators.joins import all_not_null, lookup_join
from groundtime.operators.ordered import keep_first
from groundtime.runtime.scratch import materialize
from groundtime.schemas import ROW_ID, SCHEMAS
from groundtime.sources.dropzone import (
    DEFAULT_WINDOW,
    RunWindow,
    filter_files_in_window,
)

_FEED_MONTH_KEY = ["feed", "reference_month"]

_CORRELATED_FEEDS = BUILT_IN.having(lambda feed: feed.match_rules)


def _month_bounds() -> list[Column]:
    return [
        F.min("reference_month").alias("first_month"),
        F.max("reference_month").alias("last_month"),
    ]


def build_delivery_calendar(
    drop_files: DataFrame, window: RunWindow, feeds: Feeds = BUILT_IN
) -> DataFrame:
    """For each feed and month in the window, report whether files arrived and how many days after month end."""
    expected_months = (
        drop_files.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(feeds.names)).alias("feed"))
        .withColumn(
            "reference_month",
            explode(month_spine(lit(window.since), window.last_day())),
        )
        .filter(col("reference_month") >= window.since)
    )
    delivered_files = filter_files_in_window(drop_files, window).withColumn(
        "feed", feeds.route()
    )
    return (
        expected_months.unionByName(
            delivered_files.filter(feeds.includes_row()), allowMissingColumns=True
        )
        .groupBy(_FEED_MONTH_KEY)
        .agg(
            count("delivered_at").alias("files"),
            (count("delivered_at") == 0).alias("missing"),
            F.min("delivered_at").alias("first_delivery"),
            F.max("delivered_at").alias("last_delivery"),
        )
        .withColumn(
            "days_to_last",
            datediff(
                col("last_delivery").cast("date"), add_months("reference_month", 1)
            ),
        )
    )


def summarise_column_usage(files: DataFrame) -> DataFrame:
    """Summarise ``inspect_files`` output by feed and column name: file counts, distinct positions and month range."""
    files_with_headers = files.filter(all_not_null([*_FEED_MONTH_KEY, "column_names"]))
    # Most files in a feed share a header, so aggregate by header before exploding the column names.
    header_counts = files_with_headers.groupBy("feed", "required", "column_names").agg(
        count("*").alias("files"), *_month_bounds()
    )
    headers = materialize(header_counts)
    column_name = col("column_name")
    usage = (
        headers.withColumn(
            "column_name", explode(array_distinct(array_compact("column_names")))
        )
        .groupBy(
            "feed",
            column_name,
            array_contains("required", column_name).alias("required"),
        )
        .agg(
            F.sum("files").alias("files_with"),
            count_distinct(array_position("column_names", column_name)).alias(
                "positions"
            ),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
        )
    )
    feed_totals = headers.groupBy("feed").agg(F.sum("files").alias("all_files"))
    files_without = (col("all_files") - col("files_with")).alias("files_without")
    return lookup_join(usage, feed_totals, ["feed"]).select(
        *usage.columns[:4], files_without, *usage.columns[4:]
    )


def summarise_feed_quality(events: DataFrame) -> DataFrame:
    """Count the event rows with missing or implausible values per feed and month."""
    start, release = (
        concat(col(f"{prefix}_date").cast("string"), f"{prefix}_time")
        for prefix in ("start", "release")
    )
    null_checks = {
        "no_registration": "registration",
        "no_station": "station",
        "no_chapter": "ata_chapter",
        "no_start": "start_date",
        "no_release": "release_date",
        "no_hours": "downtime_hours",
    }
    metric_conditions = {
        "event_rows": lit(True),
        **{name: isnull(column) for name, column in null_checks.items()},
        "reversed": release < start,
        "late": col("start_date") < col("reference_month"),
    }
    file_metrics = events.groupBy(*_FEED_MONTH_KEY, "source_file").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        )
    )
    totals = (F.sum(name).alias(name) for name in metric_conditions)
    return file_metrics.groupBy(_FEED_MONTH_KEY).agg(count("*").alias("files"), *totals)


def find_unresolved_registrations(events: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Find registrations missing from the fleet register, suggesting matches differing only in case or punctuation."""
    normalised_registration = upper(
        regexp_replace("registration", "[^A-Za-z0-9]", "")
    ).alias("loose")
    registration_stats = (
        events.filter(isnotnull("registration"))
        .groupBy("registration")
        .agg(
            count("*").alias("event_rows"),
            count_distinct("source_file").alias("files"),
            *_month_bounds(),
        )
    )
    unresolved = registration_stats.join(
        aircraft.select("registration").distinct(), "registration", "left_anti"
    )
    candidates = (
        aircraft.groupBy(normalised_registration)
        .agg(F.min("aircraft_id").alias("likely_aircraft_id"))
        .filter(col("loose") != "")
    )
    return lookup_join(
        unresolved.select("*", normalised_registration), candidates, ["loose"]
    ).drop("loose")


def find_changed_resends(events: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Find events whose first and last delivered versions differ. Ingestion rejects these corrections as duplicates."""
    event_key = ["feed", "registration", "start_date", "start_time"]
    compared_columns = ["release_date", "release_time", "station"]
    keyed_events = events.filter(all_not_null(["registration", "start_date"])).select(
        *event_key, *ROW_ID, *compared_columns
    )
    versions = keep_first(keyed_events, [*event_key, "source_file"], ["row_no"]).join(
        drop_files, "source_file"
    )
    version = struct(
        "delivered_at", "source_file", struct(*compared_columns).alias("values")
    )
    return (
        versions.groupBy(event_key)
        .agg(
            count("*").alias("versions"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
        .filter(~equal_null("first.values", "last.values"))
        .select(
            *event_key,
            "versions",
            *(
                col(f"{prefix}.source_file").alias(f"{prefix}_file")
                for prefix in ("first", "last")
            ),
            *(
                col(f"{prefix}.values.{name}").alias(f"{prefix}_{name}")
                for name in compared_columns
                for prefix in ("first", "last")
            ),
        )
    )


def compute_match_rates(
    events: DataFrame,
    interruptions: DataFrame,
    reports: DataFrame,
    feeds: Feeds = BUILT_IN,
) -> DataFrame:
    """Per feed and month, count events matching an interruption, multiple interruptions, a pilot report or nothing."""
    events = materialize(events.select(MATCH_COLUMNS))
    report_matches = first_report(
        events, reports.drop("cause", "action"), feeds
    ).select(*ROW_ID, "report_row_no")
    return (
        events.join(problem_id_range(events, interruptions, feeds), ROW_ID, "left")
        .join(report_matches, ROW_ID, "left")
        .groupBy(_FEED_MONTH_KEY)
        .agg(
            count("*").alias("events"),
            count("problem_id").alias("with_interruption"),
            count_if(col("problem_id") != col("highest_problem_id")).alias("ambiguous"),
            count("report_row_no").alias("with_pilot_report"),
            count_if(isnull("problem_id") & isnull("report_row_no")).alias("unmatched"),
        )
        .withColumn("interruption_rate", col("with_interruption") / col("events"))
    )


def find_near_matches(
    events: DataFrame,
    interruptions: DataFrame,
    feeds: Feeds = BUILT_IN,
    tolerance_days: int = 1,
) -> DataFrame:
    """Return unmatched interruptions with the nearest event (same aircraft and chapter) within ``tolerance_days``."""
    events = materialize(events.select(MATCH_COLUMNS))
    join_keys = ["feed", *DEFECT_KEY]
    daily_events = (
        events.filter(all_not_null(join_keys))
        .groupBy(join_keys)
        .agg(count("*").alias("rows"), F.min(struct(*ROW_ID)).alias("row"))
    )
    candidates = (
        daily_events.withColumn(
            "days_off", explode(sequence(lit(-tolerance_days), lit(tolerance_days)))
        )
        .withColumn("event_date", date_sub("event_date", "days_off"))
        .groupBy(join_keys)
        .agg(
            F.sum("rows").alias("candidates"),
            F.min(struct(F.abs("days_off"), "row", "days_off")).alias("near"),
        )
    )
    interruption_keys = interruptions.select(
        "problem_id", "reference_month", "work_order", *join_keys
    )
    return lookup_join(
        find_unmatched_interruptions(interruption_keys, events, feeds),
        candidates,
        join_keys,
        spread_nulls_by=["problem_id"],
    ).select(
        "problem_id",
        *_FEED_MONTH_KEY,
        "event_date",
        "registration",
        coalesce("candidates", lit(0)).alias("candidates"),
        col("near.row.source_file").alias("near_file"),
        col("near.row.row_no").alias("near_row_no"),
        "near.days_off",
    )


def delivery_gaps(
    spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report missing deliveries and delivery delays per feed and month."""
    drop_files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{data_dir}/drop_files.parquet"
    )
    return build_delivery_calendar(drop_files, window)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column names observed in each feed, to detect schema drift before files fail to load."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    return summarise_column_usage(inspect_files(sheet_rows, BUILT_IN))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and implausible values per feed and month."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    return summarise_feed_quality(event_rows(sheet_rows))


def unknown_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered registrations missing from the fleet register, each with its likely aircraft match."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    aircraft = spark.read.schema(SCHEMAS["aircraft"]).parquet(
        f"{data_dir}/aircraft.parquet"
    )
    return find_unresolved_registrations(event_rows(sheet_rows), aircraft)


def resent_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that were resent with a different release date, release time or station."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    drop_files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{data_dir}/drop_files.parquet"
    )
    return find_changed_resends(event_rows(sheet_rows), drop_files)


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events matched an interruption or a pilot report, per correlated feed and month."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    events = event_rows(sheet_rows, _CORRELATED_FEEDS)
    return compute_match_rates(
        events, filter_in_scope(interruptions), pilot_reports(sheet_rows)
    )


def unmatched_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched interruptions, each with the nearest event that an analyst could link manually."""
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    return find_near_matches(
        event_rows(sheet_rows, _CORRELATED_FEEDS), filter_in_scope(interruptions)
    )
