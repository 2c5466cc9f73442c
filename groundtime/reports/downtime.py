"""Fleet downtime reports, aggregated by airline, aircraft system and cause."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    struct,
    substring_index,
    try_divide,
    when,
    year,
)

from groundtime.functions.identifiers import ata_key
from groundtime.functions.numbers import null_if_negative, total
from groundtime.functions.text import trimmed
from groundtime.functions.timing import month_start
from groundtime.schemas import SCHEMAS, SHARE_FIELDS

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000
# 2^14 HyperLogLog registers keep the standard error of distinct counts under 1%.
_SKETCH_BITS = 14


def rollup_downtime(events: DataFrame) -> DataFrame:
    """Aggregate events, aircraft and hours by airline and month, by airline, by month and overall."""
    hours = null_if_negative(col("downtime_hours"))
    per_aircraft = events.groupBy("airline", "reference_month", "aircraft_id").agg(
        count("*").alias("events"),
        count(hours).alias("timed"),
        F.sum(hours).alias("hours"),
        F.sum(when(col("chargeable"), hours)).alias("charged"),
    )
    airline = col("airline")
    month = col("reference_month")
    null_col = lit(None)
    levels = {
        "airline_month": (airline, month),
        "airline": (airline, null_col),
        "month": (null_col, month),
        "total": (null_col, null_col),
    }
    grouping_sets = (
        struct(
            lit(level).alias("level"),
            airline_col.alias("airline"),
            month_col.alias("reference_month"),
        )
        for level, (airline_col, month_col) in levels.items()
    )
    expanded = per_aircraft.select(
        inline(array(*grouping_sets)), *per_aircraft.columns[2:]
    )
    # Emit a grand total row even for empty input, which Spark's cube does not do.
    total_placeholder = events.sparkSession.range(1, numPartitions=1).select(
        lit("total").alias("level")
    )
    return (
        expanded.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("level", "airline", "reference_month")
        .agg(
            total("events").alias("events"),
            count_distinct("aircraft_id").alias("aircraft"),
            total("hours").alias("downtime_hours"),
            total("charged").alias("chargeable_hours"),
            try_divide(F.sum("hours"), F.sum("timed")).alias("mean_hours"),
        )
    )


def rank_chapters_by_downtime(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each airline's ``top_n`` ATA chapters by downtime, with their share of the airline's hours."""
    chapter_totals = (
        events.filter(col("downtime_hours") > 0)
        .groupBy("airline", ata_key("ata_chapter").alias("ata_key"))
        .agg(count("*").alias("events"), F.sum("downtime_hours").alias("hours"))
        .dropna()
        .withColumn("downtime_hours", F.round("hours", 2))
    )
    rank_window = Window.partitionBy("airline").orderBy(
        desc("downtime_hours"), "ata_key"
    )
    top_chapters = chapter_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    airline_totals = chapter_totals.groupBy("airline").agg(
        F.sum("hours").alias("airline_hours")
    )
    return (
        top_chapters.join(airline_totals, "airline")
        .withColumn("share", col("hours") / col("airline_hours"))
        .select("airline", "ata_key", "place", "events", "downtime_hours", "share")
        .withColumn(
            "cumulative_share",
            F.sum("share").over(Window.partitionBy("airline").orderBy("place")),
        )
    )


def sum_hours_by_cause(events: DataFrame) -> DataFrame:
    """Allocate each airline's monthly hours to causes, using the reported shares without normalizing them."""
    shares = (
        events.filter(isnotnull("reference_month") & (col("downtime_hours") >= 0))
        .unpivot(
            ["airline", "reference_month", "downtime_hours"],
            list(SHARE_FIELDS),
            "field",
            "share",
        )
        .filter(isnotnull("share"))
    )
    return shares.groupBy(
        "airline", "reference_month", substring_index("field", "_", -1).alias("cause")
    ).agg(
        count_if(col("share") > 0).alias("events"),
        F.sum(col("downtime_hours") * col("share") / 100).alias("hours"),
        avg("share").alias("mean_share"),
    )


def aggregate_by_start_month(events: DataFrame) -> DataFrame:
    """Aggregate events and hours by airline and start month, including late-arriving events.

    ``events`` may be a batch or streaming DataFrame.
    """
    hours = null_if_negative(col("downtime_hours"))
    start_month = month_start(col("start_date"))
    return (
        events.filter(isnotnull("start_date"))
        .groupBy("airline", start_month.alias("start_month"))
        .agg(
            count("*").alias("events"),
            count_if(col("reference_month") > start_month).alias("late_events"),
            total(hours).alias("downtime_hours"),
            F.max(hours).alias("longest_hours"),
        )
    )


def estimate_downtime_percentiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 downtime hours per airline and ATA chapter using mergeable sketches."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "downtime_hours", list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        events.filter(col("downtime_hours") >= 0)
        .groupBy("airline", ata_key("ata_chapter").alias("ata_key"))
        .agg(
            count("*").alias("events"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def estimate_interrupted_aircraft(interruptions: DataFrame) -> DataFrame:
    """Estimate distinct aircraft and problems per ATA chapter and year. Period ``all`` merges the yearly sketches."""
    rows = (
        interruptions.filter(col("record_type") == "INTER")
        .select(
            ata_key("ata_chapter"),
            year("event_date"),
            trimmed("registration"),
            "problem_id",
        )
        .toDF("ata_key", "year", "aircraft", "problems")
        .dropna()
    )
    sketch_cols = ("aircraft", "problems")
    sketch_aggs = (
        hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in sketch_cols
    )
    yearly_sketches = rows.groupBy("ata_key", "year").agg(*sketch_aggs)
    return (
        yearly_sketches.withColumn(
            "period", explode(array(format_string("%04d", "year"), lit("all")))
        )
        .groupBy("ata_key", "period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_cols
            )
        )
    )


def downtime_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and chargeable downtime by airline and reference month, with subtotals."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return rollup_downtime(events)


def top_downtime_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten aircraft systems with the most downtime for each airline."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return rank_chapters_by_downtime(events)


def cause_share_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly downtime hours per airline and cause."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return sum_hours_by_cause(events)


def downtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate downtime percentiles per airline and aircraft system."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return estimate_downtime_percentiles(events)


def affected_aircraft_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate distinct count of interrupted aircraft per system, by year and overall."""
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    return estimate_interrupted_aircraft(interruptions)
