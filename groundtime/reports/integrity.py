"""Consistency and referential integrity checks for stored records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    datediff,
    explode,
    isnull,
    lit,
    when,
)

from groundtime.functions.identifiers import canonical_id, positive_or_null
from groundtime.functions.records import labels_where
from groundtime.functions.text import first_match, has_text, trimmed
from groundtime.functions.timing import seconds_between
from groundtime.operators.graph import connected_components
from groundtime.operators.joins import flag_members, lookup_join
from groundtime.reports.timeline import released_at, started_at
from groundtime.runtime.scratch import materialize
from groundtime.schemas import SCHEMAS
from groundtime.sources.tables import Tables, make_table_reader

# Maximum allowed difference between reported downtime and the elapsed time from start to release.
HOURS_TOLERANCE_SECONDS = 1_800


def _explode_issues(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    return df.select(
        "entity", "record_id", explode(labels_where(conditions)).alias("issue")
    )


def _find_event_issues(read_table: Tables) -> DataFrame:
    events = read_table("downtime_events").withColumns(
        {
            "entity": lit("event"),
            "record_id": col("event_id"),
            "start": started_at(),
            "release": released_at(),
        }
    )
    elapsed_seconds = seconds_between(col("start"), col("release"))
    diff_seconds = F.abs(F.round(col("downtime_hours") * 3600) - elapsed_seconds)
    return _explode_issues(
        flag_members(
            events,
            read_table("aircraft"),
            ["aircraft_id"],
            "has_aircraft",
            spread_nulls_by=["event_id"],
        ),
        {
            "no_aircraft": ~col("has_aircraft"),
            "no_start": isnull("start"),
            "reversed": elapsed_seconds < 0,
            "hours_mismatch": (elapsed_seconds >= 0)
            & (diff_seconds > HOURS_TOLERANCE_SECONDS),
        },
    )


def _find_child_issues(read_table: Tables) -> DataFrame:
    """Check links and removals together for orphans and duplicates. ``subject`` is the code id or part number."""
    duplicate_keys = ["entity", "event_id", "subject"]
    fail_links = read_table("event_fail_codes").select(
        lit("fail_link"), "event_id", "fail_code_id", "link_id"
    )
    root_links = read_table("event_root_codes").select(
        lit("root_link"), "event_id", "root_code_id", "link_id"
    )
    removals = read_table("part_removals").select(
        lit("removal"), "event_id", "name", "removal_id"
    )
    children = (
        fail_links.union(root_links).union(removals).toDF(*duplicate_keys, "record_id")
    )
    fail_codes = read_table("fail_codes").select(lit("fail_link"), "fail_code_id")
    root_codes = read_table("root_codes").select(lit("root_link"), "root_code_id")
    codes = fail_codes.union(root_codes).toDF("entity", "subject")
    counts = (
        children.dropna()
        .groupBy(duplicate_keys)
        .agg(F.min("record_id").alias("original"), count("*").alias("copies"))
    )
    join_options = {"spread_nulls_by": ["record_id"]}
    flagged = lookup_join(
        children, counts.filter(col("copies") > 1), duplicate_keys, **join_options
    )
    flagged = flag_members(
        flagged,
        read_table("downtime_events"),
        ["event_id"],
        "has_event",
        **join_options,
    )
    flagged = flag_members(
        flagged, codes, ["entity", "subject"], "has_code", **join_options
    )
    return _explode_issues(
        flagged,
        {
            "no_event": ~col("has_event"),
            "repeated": col("record_id") > col("original"),
            "no_code": (col("entity") != "removal") & ~col("has_code"),
        },
    )


def find_integrity_issues(read_table: Tables) -> DataFrame:
    """Return one row per record and issue: orphans, duplicates, missing starts and inconsistent times or hours."""
    return _find_event_issues(read_table).unionByName(_find_child_issues(read_table))


def validate_problem_links(events: DataFrame, interruptions: DataFrame) -> DataFrame:
    """Check that each stored problem id parses and references an interruption with the same aircraft and date."""
    parsed_id = first_match(trimmed("problem_id"), r"\A(\d{1,18})(?:\.0+)?\z", 1).cast(
        "long"
    )
    linked_events = events.filter(has_text("problem_id")).select(
        "event_id",
        col("problem_id").alias("stored_value"),
        parsed_id.alias("problem_id"),
        trimmed("registration").alias("registration"),
        "start_date",
    )
    interruption_lookup = interruptions.select(
        "problem_id",
        trimmed("registration").alias("interrupted"),
        "event_date",
        lit(True).alias("found"),
    ).distinct()
    days_apart = datediff("start_date", "event_date")
    status = (
        when(isnull("problem_id"), "unreadable")
        .when(isnull("found"), "unknown")
        .when(col("registration") != col("interrupted"), "other_aircraft")
        .when(days_apart != 0, "other_date")
        .otherwise("ok")
    )
    return lookup_join(
        linked_events, interruption_lookup, ["problem_id"], spread_nulls_by=["event_id"]
    ).select(
        "event_id",
        "stored_value",
        "problem_id",
        status.alias("status"),
        days_apart.alias("days_apart"),
    )


def cluster_incidents(events: DataFrame) -> DataFrame:
    """Cluster events into connected components linked by problem id, or by work order within an airline."""
    problem_id, work_order = (
        positive_or_null(canonical_id(trimmed(name)))
        for name in ("problem_id", "log_number")
    )
    # Problem ids are all digits, so they cannot collide with work order keys, which have an airline suffix.
    link_keys = array(problem_id, concat(work_order, lit(" "), "airline"))
    event_keys = events.select("event_id", explode(link_keys).alias("tie")).dropna()
    # Linking each event to one hub per key yields the same components without generating all pairwise edges.
    hubs = event_keys.groupBy("tie").agg(
        F.min("event_id").alias("hub"), count("*").alias("size")
    )
    hubs = hubs.filter(col("size") > 1)
    edges = lookup_join(event_keys, hubs, ["tie"], "inner").filter(
        col("event_id") != col("hub")
    )
    components = connected_components(
        edges.select("event_id", "hub").toDF("a", "b")
    ).toDF("event_id", "component")

    start_dates = events.select("event_id", "start_date")
    joined = materialize(start_dates.join(components, "event_id"))
    incidents = joined.groupBy("component").agg(
        F.min("event_id").alias("incident_id"),
        count("*").alias("incident_events"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )
    singleton_defaults = {
        "incident_id": "event_id",
        "incident_events": lit(1),
        "first_start": "start_date",
        "last_start": "start_date",
    }
    return start_dates.join(
        lookup_join(joined.drop("start_date"), incidents, ["component"]),
        "event_id",
        "left",
    ).select(
        "event_id",
        *(
            coalesce(name, default).alias(name)
            for name, default in singleton_defaults.items()
        ),
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored events, links and removals that are orphaned, duplicated or inconsistent."""
    return find_integrity_issues(make_table_reader(spark, data_dir))


def problem_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored problem id against the interruption it references."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    return validate_problem_links(events, interruptions)


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to an incident based on shared problem ids and work orders."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return cluster_incidents(events)
