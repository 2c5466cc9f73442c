"""Per-aircraft timeline reports. Events may be skewed, so no single task sorts an aircraft's full history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    day,
    explode,
    greatest,
    inline,
    isnotnull,
    last_day,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from groundtime.functions.identifiers import ata_key, valid_identifier_or_null
from groundtime.functions.timing import (
    month_spine,
    seconds_between,
    parse_stored_timestamp,
)
from groundtime.operators.graph import find_chain_roots
from groundtime.operators.joins import lookup_join
from groundtime.operators.ordered import (
    chunk_by_range,
    add_preceding_max,
    add_preceding_min,
)
from groundtime.runtime.scratch import materialize
from groundtime.schemas import SCHEMAS

_SECONDS_PER_DAY = 86_400


def started_at() -> Column:
    """Return a stored event's start timestamp, or null if unknown."""
    return parse_stored_timestamp(col("start_date"), col("start_time")).alias(
        "started_at"
    )


def released_at() -> Column:
    """Return a stored event's release timestamp, or null if unknown."""
    return parse_stored_timestamp(col("release_date"), col("release_time")).alias(
        "released_at"
    )


def overlaps(events: DataFrame) -> DataFrame:
    """Find events that overlap earlier events on the same aircraft, pairing each with the one released last."""
    order_by = ["started_at", "event_id"]
    intervals = events.select("event_id", "aircraft_id", started_at(), released_at())
    intervals = intervals.dropna(subset=["aircraft_id", "started_at"])
    release = col("released_at")
    # Invert the release order so that the minimum struct is the latest release, with ties broken by lowest id.
    release_desc_key = seconds_between(release, lit("2000-01-01").cast("timestamp_ntz"))
    candidate = when(release.isNotNull(), struct(release_desc_key, "event_id", release))
    return (
        add_preceding_min(
            chunk_by_range(intervals, ["aircraft_id"], order_by),
            ["aircraft_id"],
            order_by,
            candidate,
            "cover",
        )
        .filter(col("started_at") < col("cover.released_at"))
        .select(
            "event_id",
            "aircraft_id",
            "started_at",
            col("cover.event_id").alias("covering_event_id"),
            col("cover.released_at").alias("covered_until"),
        )
    )


def compute_monthly_availability(events: DataFrame) -> DataFrame:
    """Compute downtime hours and availability per aircraft and calendar month, counting overlaps once."""
    start = col("started_at")
    release = col("released_at")
    month = col("month_start")
    month_seconds = day(last_day(month)) * _SECONDS_PER_DAY
    start_offset, end_offset = (
        seconds_between(month.cast("timestamp_ntz"), ts) for ts in (start, release)
    )
    # Merging intervals with the same start caps each aircraft-month partition at one row per second.
    intervals = (
        events.select("aircraft_id", started_at(), released_at())
        .filter(isnotnull("aircraft_id"))
        .withColumn("month_start", explode(month_spine(start, release)))
        .withColumns(
            {
                "since": greatest(start_offset, lit(0)),
                "until": least(end_offset, month_seconds),
            }
        )
        .filter(col("since") < col("until"))
        .groupBy("aircraft_id", "month_start", "since")
        .agg(count("*").alias("events"), F.max("until").alias("until"))
    )
    month_window = Window.partitionBy("aircraft_id", "month_start").orderBy("since")
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    added_seconds = greatest(
        col("until") - greatest("since", F.max("until").over(preceding_window)), lit(0)
    )
    return (
        intervals.withColumn("seconds", added_seconds)
        .groupBy("aircraft_id", "month_start")
        .agg(
            F.sum("events").alias("events"),
            (F.sum("seconds") / 3600).alias("down_hours"),
            (1 - F.sum("seconds") / month_seconds).alias("availability"),
        )
    )


def repeats(events: DataFrame, window_days: int = 15) -> DataFrame:
    """Find events within ``window_days`` of a previous event for the same aircraft and ATA chapter."""
    keys = ["aircraft_id", "ata_key"]
    order_by = ["start_date", "start_time", "event_id"]
    keyed_events = events.select(
        "aircraft_id", ata_key("ata_chapter").alias("ata_key"), *order_by
    )
    keyed_events = keyed_events.dropna(subset=[*keys, "start_date"])
    chunks = chunk_by_range(keyed_events, keys, order_by)
    lookback_window = (
        Window.partitionBy(keys)
        .orderBy(unix_date("start_date"))
        .rangeBetween(-window_days, 0)
    )
    daily_counts = chunks.groupBy(*keys, "start_date").count()
    daily_counts = daily_counts.withColumn(
        "events_in_window", F.sum("count").over(lookback_window)
    )
    repeat_events = (
        add_preceding_max(chunks, keys, order_by, struct(*order_by), "previous")
        .withColumn("days_since", datediff("start_date", "previous.start_date"))
        .filter(col("days_since") <= window_days)
    )
    return lookup_join(repeat_events, daily_counts, [*keys, "start_date"]).select(
        "event_id",
        *keys,
        "start_date",
        col("previous.event_id").alias("previous_event_id"),
        "days_since",
        "events_in_window",
    )


def _find_previous_removals(removals: DataFrame) -> DataFrame:
    """Link each removal to the latest earlier one that installed the removed unit on the same aircraft."""

    def build_movement(part_col: str, serial_col: str, is_install: bool) -> Column:
        part_number, serial_number = (
            valid_identifier_or_null(col(name)) for name in (part_col, serial_col)
        )
        return struct(
            part_number.alias("part"),
            serial_number.alias("serial"),
            lit(is_install).alias("fitted"),
        )

    # Within a record, the removal sorts before the installation, so a record cannot be its own predecessor.
    unit_keys = ["aircraft_id", "part", "serial"]
    order_by = ["started_at", "removal_id", "fitted"]
    movement_cols = inline(
        array(
            build_movement("name", "sn_off", False),
            build_movement("pn_on", "sn_on", True),
        )
    )
    movements = removals.select(
        "aircraft_id", "started_at", "removal_id", movement_cols
    ).dropna()
    installation = when(col("fitted"), struct("started_at", "removal_id"))
    return (
        add_preceding_max(
            chunk_by_range(movements, unit_keys, order_by),
            unit_keys,
            order_by,
            installation,
            "fitting",
        )
        .filter(~col("fitted") & isnotnull("fitting"))
        .select(
            "removal_id",
            col("fitting.removal_id").alias("previous_removal_id"),
            datediff(
                col("started_at").cast("date"), col("fitting.started_at").cast("date")
            ).alias("days_fitted"),
        )
    )


def build_replacement_chains(part_removals: DataFrame, events: DataFrame) -> DataFrame:
    """Link each removal to its predecessor in the same part position and to the first removal in its chain."""
    removals = part_removals.join(
        events.select("event_id", "aircraft_id", started_at()).dropna(), "event_id"
    )
    predecessors = materialize(_find_previous_removals(removals))
    chain_roots = find_chain_roots(
        predecessors.select("removal_id", "previous_removal_id").toDF(
            "node", "previous"
        )
    )
    return (
        removals.join(predecessors, "removal_id", "left")
        .join(chain_roots.withColumnRenamed("node", "removal_id"), "removal_id", "left")
        .select(
            "removal_id",
            "aircraft_id",
            "previous_removal_id",
            coalesce("origin", "removal_id").alias("first_removal_id"),
            coalesce("depth", lit(0)).alias("depth"),
            "days_fitted",
        )
    )


def overlapping_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that started while their aircraft was already out of service."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return overlaps(events)


def aircraft_monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours out of service and availability per aircraft and calendar month."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return compute_monthly_availability(events)


def repeat_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events in which the same system grounded the same aircraft again within 15 days."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return repeats(events)


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the replacement history of each part position on an aircraft."""
    removals = spark.read.schema(SCHEMAS["part_removals"]).parquet(
        f"{data_dir}/part_removals.parquet"
    )
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return build_replacement_chains(removals, events)
