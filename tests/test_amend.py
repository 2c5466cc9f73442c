"""Tests for applying corrections from re-sent deliveries to the store."""

import os
from datetime import date, datetime

from groundtime.cli import EXIT_CODE_REJECTS, main
from groundtime.feeds.airlines import AMBRA
from groundtime.plans.amend import amend_events
from groundtime.schemas import CANONICAL_FIELDS, STRING, record
from groundtime.sources.store import Store
from tests.builders import (
    MARCH,
    event,
    make_grid,
    put_file,
    table,
    make_text_workbook,
    write_tables,
)
from tests.compare import collect_sorted_rows
from tests.scenario import FIRST, RESENT, row, write_scenario

OUTCOMES_SCHEMA = record(**CANONICAL_FIELDS, aircraft_id=STRING, outcome=STRING)
DELIVERED_VALUES = {
    "start_date": MARCH,
    "release_date": MARCH,
    "release_time": "09:00:00",
    "downtime_hours": 2.0,
    "station": "AAA",
}


def version(source_file, row_no, aircraft_id, **corrections):
    metadata = {
        "source_file": source_file,
        "row_no": row_no,
        "aircraft_id": aircraft_id,
        "outcome": "duplicate",
    }
    return tuple(
        map((DELIVERED_VALUES | metadata | corrections).get, OUTCOMES_SCHEMA.names)
    )


def test_corrections_are_applied_once_and_preserve_analyst_edits(spark, tmp_path):
    edits = {"B": {"release_date": date(2023, 3, 2)}, "E": {"start_date": None}}
    stored_events = [
        event(
            key,
            aircraft_id=key,
            source_file="first",
            **DELIVERED_VALUES | edits.get(key, {}),
        )
        for key in "ABCDE"
    ]
    store = Store(
        spark,
        str(tmp_path / "store"),
        write_tables(tmp_path, downtime_events=stored_events),
    )
    delivery_days = {"stale": 1, "first": 2, "again": 3, "third": 4}
    drop_files = [
        {"source_file": name, "delivered_at": datetime(2023, 4, day)}
        for name, day in delivery_days.items()
    ]
    later_release = {"release_time": "10:00:00", "downtime_hours": 3.0}
    versions = [
        *(
            version("first", row_no, aircraft_id)
            for row_no, aircraft_id in enumerate("ABCD")
        ),
        version("again", 1, "A", **later_release, station=None),
        version("again", 2, "A", station="LOW"),
        version("again", 3, "B", **later_release, station="BBB"),
        version("again", 4, "C", downtime_hours=2.0 + 1e-12),
        version("stale", 1, "D", station="OLD"),
        version("first", 5, "E", start_date=None),
        version("again", 5, "E", start_date=None, station="ANY"),
    ]

    def run_amend(rows):
        return amend_events(
            store,
            spark.createDataFrame(rows, OUTCOMES_SCHEMA),
            table(spark, "drop_files", drop_files),
        )

    assert collect_sorted_rows(
        run_amend(versions),
        "event_id",
        "loaded_from",
        "row_no",
        "amended_fields",
        "held_fields",
    ) == [
        ("A", "first", 1, ["release_time", "downtime_hours"], []),
        ("B", "first", 3, ["station"], ["release_time", "downtime_hours"]),
    ]
    assert collect_sorted_rows(
        store.read("downtime_events"),
        "event_id",
        "downtime_hours",
        "station",
        "source_file",
    ) == [
        ("A", 3.0, "AAA", "again"),
        ("B", 2.0, "BBB", "again"),
        *((event_id, 2.0, "AAA", "first") for event_id in "CDE"),
    ]
    # A second run picks up only the third version, which reverts the correction.
    assert collect_sorted_rows(
        run_amend([*versions, version("third", 1, "A")]), "event_id", "downtime_hours"
    ) == [("A", 2.0)]


def test_ingest_command_amends_events_from_resent_workbook(spark, tmp_path):
    tables_dir = write_scenario(tmp_path / "tables")
    drop_zone = tmp_path / "zone"
    for minute, (path, text) in enumerate(
        {FIRST: "Leak", RESENT: "Fuel leak"}.items(), 1
    ):
        put_file(
            drop_zone,
            path,
            make_text_workbook(OOS=make_grid(AMBRA.events, row("XA-A", 9, text))),
        )
        os.utime(drop_zone / path, (0, 60 * minute))
    store_args = ["--store", str(tmp_path / "store"), "--seed", tables_dir]
    input_args = [
        "--workbooks",
        str(drop_zone),
        "--interruptions",
        f"{tables_dir}/interruptions.parquet",
    ]
    assert (
        main(["ingest", *store_args, *input_args, "--since", "2023-01-01", "--amend"])
        == EXIT_CODE_REJECTS
    )
    loaded_df = (
        Store(spark, store_args[1]).read("downtime_events").filter("event_id != 'E1'")
    )
    assert collect_sorted_rows(loaded_df, "event_description", "source_file") == [
        ("Fuel leak", RESENT)
    ]
