"""Test reports against hand-computed results and on data heavily skewed toward one aircraft."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, format_string, lit, sequence

from groundtime.reports import integrity, timeline
from tests.builders import event, table
from tests.compare import collect_sorted_rows


def grounded(event_id, start, release=None, **fields):
    time_fields = {
        "start_date": date.fromisoformat(start[:10]),
        "start_time": f"{start[11:]}:00",
    }
    if release:
        time_fields |= {
            "release_date": date.fromisoformat(release[:10]),
            "release_time": f"{release[11:]}:00",
        }
    return event(event_id, aircraft_id="A", **time_fields, **fields)


def test_availability_counts_overlaps_once_and_splits_at_month_boundaries(spark):
    events = [
        grounded("long", "2023-01-31 12:00", "2023-03-01 00:00"),
        grounded("inside", "2023-02-10 00:00", "2023-02-11 00:00"),
        grounded("clock change", "2023-03-26 01:00", "2023-03-26 04:00"),
        grounded("reversed", "2023-04-02 00:00", "2023-04-01 00:00"),
        grounded("open", "2023-05-01 00:00"),
    ]
    assert collect_sorted_rows(
        timeline.compute_monthly_availability(
            table(spark, "downtime_events", events)
        ).drop("aircraft_id")
    ) == [
        (date(2023, 1, 1), 1, 12, pytest.approx(1 - 12 / 744)),
        (date(2023, 2, 1), 2, 672, 0),
        (date(2023, 3, 1), 1, 3, pytest.approx(1 - 3 / 744)),
    ]


def test_event_starting_at_previous_release_does_not_overlap(spark):
    events = [
        grounded("b", "2023-03-01 08:00", "2023-03-01 12:00"),
        grounded("a", "2023-03-01 09:00", "2023-03-01 12:00"),
        grounded("c", "2023-03-01 11:59"),
        grounded("d", "2023-03-01 12:00", "2023-03-01 13:00"),
    ]
    overlaps_df = timeline.overlaps(table(spark, "downtime_events", events))
    noon = datetime(2023, 3, 1, 12)
    assert collect_sorted_rows(
        overlaps_df, "event_id", "covering_event_id", "covered_until"
    ) == [("a", "b", noon), ("c", "a", noon)]


def test_duplicate_events_do_not_cause_join_explosion(spark, as_if_large):
    num_copies = 100_000
    base_event = grounded(
        "", "2023-03-01 08:00", "2023-03-01 12:00", ata_chapter="05", problem_id="7.0"
    )
    copy_number = explode(sequence(lit(1), lit(num_copies)))
    events_df = table(spark, "downtime_events", [base_event]).withColumn(
        "n", copy_number
    )
    events_df = events_df.withColumn("event_id", format_string("%06d", "n"))

    assert collect_sorted_rows(
        timeline.overlaps(events_df).groupBy("covering_event_id").count()
    ) == [("000001", num_copies - 1)]
    id_gap = col("event_id").cast("int") - col("previous_event_id").cast("int")
    assert collect_sorted_rows(
        timeline.repeats(events_df).groupBy(id_gap, "events_in_window").count()
    ) == [(1, num_copies, num_copies - 1)]
    incident_sizes_df = (
        integrity.cluster_incidents(events_df)
        .groupBy("incident_id", "incident_events")
        .count()
    )
    assert collect_sorted_rows(incident_sizes_df) == [
        ("000001", num_copies, num_copies)
    ]
