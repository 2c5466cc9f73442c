"""Reliability reports by fail code, supplier and part, based on analyst coding, plus the review backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from groundtime.functions.identifiers import valid_identifier_or_null
from groundtime.functions.numbers import null_if_negative, total
from groundtime.functions.text import has_text
from groundtime.functions.timing import month_index, month_start
from groundtime.operators.joins import flag_members, lookup_join
from groundtime.operators.ordered import keep_first
from groundtime.schemas import SCHEMAS

# A unit removed in at least this many events counts as a repeat unit.
REPEAT_UNIT_EVENTS = 3


def summarise_monthly_fail_codes(
    events: DataFrame, links: DataFrame, fail_codes: DataFrame
) -> DataFrame:
    """Aggregate events and hours by fail code and month, with a rolling 3-month count and month-over-month change."""
    monthly = (
        links.join(fail_codes, "fail_code_id")
        .select("event_id", "name")
        .distinct()
        .join(events.filter(isnotnull("reference_month")), "event_id")
        .groupBy(
            fail_codes["name"],
            month_start(col("reference_month")).alias("reference_month"),
        )
        .agg(
            count("*").alias("events"),
            total(null_if_negative(col("downtime_hours"))).alias("downtime_hours"),
        )
    )
    window = Window.partitionBy("name").orderBy(month_index(col("reference_month")))
    prev_month_events = coalesce(
        F.sum("events").over(window.rangeBetween(-1, -1)), lit(0)
    )
    return monthly.withColumns(
        {
            "events_3m": F.sum("events").over(window.rangeBetween(-2, 0)),
            "change": col("events") - prev_month_events,
        }
    )


def aggregate_by_supplier(
    events: DataFrame, links: DataFrame, root_codes: DataFrame, removals: DataFrame
) -> DataFrame:
    """Aggregate events, hours and removals by supplier. ``shared_hours`` splits each event among its suppliers."""
    suppliers = root_codes.select(
        "root_code_id", col("supplier.name").alias("supplier_name")
    ).dropna()
    # The collected set is bounded by the number of suppliers, regardless of how many links an event has.
    supplier_links = links.join(suppliers, "root_code_id")
    event_suppliers = supplier_links.groupBy("event_id").agg(
        collect_set("supplier_name").alias("names")
    )
    hours = null_if_negative(col("downtime_hours"))
    return (
        event_suppliers.join(events, "event_id")
        .join(removals.groupBy("event_id").count(), "event_id", "left")
        .withColumn("supplier_name", explode("names"))
        .groupBy("supplier_name")
        .agg(
            count("*").alias("events"),
            count_distinct("aircraft_id").alias("aircraft"),
            total(hours).alias("downtime_hours"),
            total(when(col("chargeable"), hours)).alias("chargeable_hours"),
            total(hours / array_size("names")).alias("shared_hours"),
            total("count").alias("removals"),
        )
    )


def aggregate_by_part(removals: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate removals, repeatedly removed units, spares coverage and downtime by part number."""
    valid_removals = removals.select(
        "removal_id",
        "event_id",
        valid_identifier_or_null(col("name")).alias("part_number"),
        "sn_off",
        "pool",
        "rspl",
    ).dropna(subset=["event_id", "part_number"])
    deduplicated = keep_first(
        valid_removals, ["event_id", "part_number", "sn_off"], ["removal_id"]
    )
    joined = lookup_join(
        deduplicated, events.select("event_id", "downtime_hours"), ["event_id"], "inner"
    )
    per_event = joined.groupBy(
        "part_number",
        "event_id",
        null_if_negative(col("downtime_hours")).alias("hours"),
    ).agg(
        count("*").alias("removals"),
        count_if("pool").alias("pool"),
        count_if("rspl").alias("rspl"),
    )
    per_unit = (
        joined.groupBy(
            "part_number", valid_identifier_or_null(col("sn_off")).alias("unit")
        )
        .count()
        .dropna()
    )
    return (
        per_event.unionByName(per_unit, allowMissingColumns=True)
        .groupBy("part_number")
        .agg(
            F.sum("removals").alias("removals"),
            count("event_id").alias("events"),
            count("unit").alias("units"),
            count_if(col("count") >= REPEAT_UNIT_EVENTS).alias("repeat_units"),
            (F.sum("pool") / F.sum("removals")).alias("pool_share"),
            (F.sum("rspl") / F.sum("removals")).alias("rspl_share"),
            total("hours").alias("downtime_hours"),
        )
    )


def summarise_backlog(
    events: DataFrame, fail_links: DataFrame, root_links: DataFrame
) -> DataFrame:
    """Summarise events missing a review, a fail code or a root code, by airline and month."""
    with_fail_flag = flag_members(
        events, fail_links.filter(isnotnull("fail_code_id")), ["event_id"], "has_fail"
    )
    flagged = flag_members(
        with_fail_flag,
        root_links.filter(isnotnull("root_code_id")),
        ["event_id"],
        "has_root",
    )
    has_fail = col("has_fail")
    has_root = col("has_root")
    is_unreviewed = ~has_text("issue_status").eqNullSafe(True)
    return flagged.groupBy("airline", "reference_month").agg(
        count("*").alias("events"),
        count_if(is_unreviewed).alias("unreviewed"),
        count_if(~has_fail).alias("no_fail_code"),
        count_if(~has_root).alias("no_root_code"),
        count_if(col("chargeable") & ~(has_fail & has_root)).alias(
            "chargeable_uncoded"
        ),
        total(when(is_unreviewed, null_if_negative(col("downtime_hours")))).alias(
            "unreviewed_hours"
        ),
        F.min(when(is_unreviewed, col("start_date"))).alias("oldest_unreviewed"),
    )


def fail_code_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly events, downtime and trend metrics per fail code."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    fail_links = spark.read.schema(SCHEMAS["event_fail_codes"]).parquet(
        f"{data_dir}/event_fail_codes.parquet"
    )
    fail_codes = spark.read.schema(SCHEMAS["fail_codes"]).parquet(
        f"{data_dir}/fail_codes.parquet"
    )
    return summarise_monthly_fail_codes(events, fail_links, fail_codes)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events, downtime and removals attributed to each supplier by root cause."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    root_links = spark.read.schema(SCHEMAS["event_root_codes"]).parquet(
        f"{data_dir}/event_root_codes.parquet"
    )
    root_codes = spark.read.schema(SCHEMAS["root_codes"]).parquet(
        f"{data_dir}/root_codes.parquet"
    )
    removals = spark.read.schema(SCHEMAS["part_removals"]).parquet(
        f"{data_dir}/part_removals.parquet"
    )
    return aggregate_by_supplier(events, root_links, root_codes, removals)


def removal_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals, repeatedly removed units, spares coverage and downtime per part number."""
    removals = spark.read.schema(SCHEMAS["part_removals"]).parquet(
        f"{data_dir}/part_removals.parquet"
    )
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return aggregate_by_part(removals, events)


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the analyst review backlog per airline and month."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    fail_links = spark.read.schema(SCHEMAS["event_fail_codes"]).parquet(
        f"{data_dir}/event_fail_codes.parquet"
    )
    root_links = spark.read.schema(SCHEMAS["event_root_codes"]).parquet(
        f"{data_dir}/event_root_codes.parquet"
    )
    return summarise_backlog(events, fail_links, root_links)
