"""Test that wide rows are shuffled and materialized only when the result requires it."""

from datetime import date, timedelta

import pyarrow.parquet as pq
from pyspark.sql.functions import col, concat, date_add, lit, when

from groundtime.feeds.canonical import deduplicate_events
from groundtime.plans import amend
from groundtime.plans.ingest import Rules, assign_outcomes
from groundtime.review.edits import Edits
from groundtime.review.sync import Sync
from groundtime.runtime.scratch import materialize
from groundtime.schemas import CANONICAL_FIELDS
from groundtime.sources.dropzone import DEFAULT_WINDOW
from groundtime.sources.tables import get_file_format
from tests.test_driver_traffic import table

NUM_ROWS = 2_000


def make_delivered_events(spark, **overrides):
    """Build synthetic daily events for one aircraft. The last ten duplicate the first ten."""
    day_offset = col("id") % (NUM_ROWS - 10)
    columns = {
        "source_file": lit("a.xlsx"),
        "row_no": col("id"),
        "start_date": date_add(lit(date(2020, 1, 1)), day_offset.cast("int")),
        "event_description": concat(lit("Leak "), day_offset),
    } | overrides
    fields = (
        columns.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in CANONICAL_FIELDS.items()
    )
    return spark.range(NUM_ROWS, numPartitions=2).select(
        *fields, lit("A1").alias("aircraft_id")
    )


def count_shuffled_narratives(df):
    """Count the shuffle records with an ``event_description`` column written by the last execution of ``df``."""

    def count_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        shuffles_wide_rows = (
            node.nodeName() == "Exchange"
            and "event_description" in node.schema().json()
        )
        num_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_wide_rows
            else 0
        )
        return num_records + sum(
            count_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_deduplication_shuffles_full_rows_only_for_duplicates(spark, as_if_large):
    deduplicated_df = deduplicate_events(make_delivered_events(spark))
    assert sorted(row.row_no for row in deduplicated_df.collect()) == list(
        range(NUM_ROWS - 10)
    )
    assert 0 < count_shuffled_narratives(deduplicated_df) < 50


def test_assign_outcomes_shuffles_only_rows_with_key_conflicts(spark, as_if_large):
    config = Rules(DEFAULT_WINDOW)
    resolved_df = make_delivered_events(spark).withColumn(
        "fleet_type", lit(config.fleet_type)
    )
    stored_df = resolved_df.filter(
        col("start_date") == date(2020, 1, 1) + timedelta(20)
    )
    outcomes_df = assign_outcomes(resolved_df, stored_df, config)
    expected = dict.fromkeys(range(NUM_ROWS), "inserted") | dict.fromkeys(
        range(NUM_ROWS - 10, NUM_ROWS), "duplicate"
    )
    assert sorted((row.row_no, row.outcome) for row in outcomes_df.collect()) == [
        *(expected | {20: "already_loaded"}).items()
    ]
    assert 0 < count_shuffled_narratives(outcomes_df) < 50


def test_find_amendments_materializes_only_resent_events(spark, monkeypatch):
    events_df = make_delivered_events(
        spark, source_file=when(col("id") < NUM_ROWS - 10, "a.xlsx").otherwise("b.xlsx")
    )
    events_df = events_df.withColumns(
        {"outcome": lit("inserted"), "event_id": col("row_no").cast("string")}
    )
    files_df = events_df.select(
        "source_file", lit(date(2023, 3, 1)).alias("delivered_at")
    ).distinct()
    row_counts = []
    original_materialize = amend.materialize
    monkeypatch.setattr(
        amend,
        "materialize",
        lambda df: row_counts.append(df.count()) or original_materialize(df),
    )
    station = when(col("source_file") == "b.xlsx", "HUB")
    stored_df = events_df.filter(col("source_file") == "a.xlsx")
    amendments_df = amend.find_amendments(
        events_df.withColumn("station", station), files_df, stored_df
    )
    assert sorted(amendments_df.select("event_id", "amended_fields").collect()) == [
        (str(n), ["station"]) for n in range(10)
    ]
    assert max(row_counts) < 50


def test_sync_shuffles_only_patched_events(spark, as_if_large):
    events_df = table(
        spark, "downtime_events", NUM_ROWS, event_id=col("id"), header=lit("Pump")
    )
    sheet_df = table(
        spark,
        "review_rows",
        10,
        event_id=col("id"),
        row_no=col("id"),
        header=lit("Valve"),
    )
    outcome_df = Sync(Edits(sheet_df), lambda _: events_df, version=1).outcome("event")
    expected = [
        (str(n), "Valve", "updated") if n < 10 else (str(n), "Pump", "kept")
        for n in range(NUM_ROWS)
    ]
    assert sorted(
        (row.event_id, row.header, row.action) for row in outcome_df.collect()
    ) == sorted(expected)
    assert 0 < count_shuffled_narratives(outcome_df) < 50


def test_scratch_and_stored_tables_use_zstd_compression(spark, tmp_path):
    materialize(make_delivered_events(spark), str(tmp_path / "scratch"))
    get_file_format("downtime_events").write(
        make_delivered_events(spark), str(tmp_path / "stored"), buckets=1
    )
    file_metadata = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}
