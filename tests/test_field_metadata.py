"""Tests that the event table's field metadata determines which columns an upload can write."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from groundtime.plans.apply import (
    apply_and_count_fields,
    apply_event_fields,
    set_calculated_fields,
)
from groundtime.plans.snapshot import write_snapshot
from groundtime.review.fields import get_writable_columns
from groundtime.schemas import EVENTS, SCHEMAS, WRITABLE_FIELDS
from groundtime.sources.store import Store
from tests.builders import MARCH, event, table
from tests.compare import collect_sorted_rows


def make_review_sheet(spark, **cells):
    return (
        spark.range(1)
        .select(lit("edits").alias("source_file"), col("id").alias("row_no"))
        .withColumns({name: lit(text) for name, text in cells.items()})
    )


@pytest.fixture
def store(spark, tmp_path):
    """Return a store whose seed table metadata marks ``pcr`` as calculated and ``airline`` as not calculated."""
    events_df = table(
        spark,
        "downtime_events",
        [event("e1", pcr="1", header="<b>Pump</b>"), event("e2")],
    )
    seed_df = events_df.withMetadata(
        "pcr", {"calculated": True, "owner": "IT"}
    ).withMetadata("airline", {"calculated": False})
    seed_df.write.parquet(str(tmp_path / "seed" / "downtime_events.parquet"))
    return Store(spark, str(tmp_path / "store"), str(tmp_path / "seed"))


def test_review_sheet_has_36_writable_fields_by_default():
    assert (
        tuple(get_writable_columns(SCHEMAS["review_rows"].names, EVENTS))
        == WRITABLE_FIELDS
    )
    assert len(WRITABLE_FIELDS) == 36


def test_stored_metadata_controls_writable_fields_and_survives_writes_and_snapshots(
    spark, store, tmp_path
):
    cells = {
        "name": "x",
        "pcr": "2",
        "airline": "AIR",
        "header": "Pump",
        "downtime_hours": " 2.5",
        "notes": "?",
    }
    assert collect_sorted_rows(
        apply_and_count_fields(
            store, make_review_sheet(spark, event_id="e1", removal__name="P1", **cells)
        )
    ) == [
        ("airline", "writable", 1, 1),
        ("downtime_hours", "writable", 1, 1),
        ("event_id", "identity", 0, 0),
        ("header", "writable", 0, 0),
        ("name", "identity", 1, 0),
        ("notes", "unknown", 0, 0),
        ("pcr", "calculated", 1, 0),
        ("removal__name", "child", 0, 0),
    ]
    assert collect_sorted_rows(
        store.read("downtime_events"),
        "name",
        "pcr",
        "airline",
        "header",
        "downtime_hours",
    ) == [
        ("DT-e1", "1", "AIR", "<b>Pump</b>", 2.5),
        ("DT-e2", None, None, None, None),
    ]
    write_snapshot(store, str(tmp_path / "today"))
    reloaded_stores = (
        Store(spark, store.root),
        Store(spark, str(tmp_path / "fresh"), str(tmp_path / "today")),
    )
    written_df = spark.read.parquet(store.folders["downtime_events"][-1])
    for events_df in (
        written_df,
        *(reloaded.read("downtime_events") for reloaded in reloaded_stores),
    ):
        assert events_df.schema["pcr"].metadata == {"calculated": True, "owner": "IT"}


def test_set_calculated_fields_changes_writable_fields_without_rewriting_events(
    spark, store
):
    original_folders = store.folders["downtime_events"]
    set_calculated_fields(store, ["header"])
    assert store.folders["downtime_events"] == original_folders

    apply_event_fields(
        store,
        make_review_sheet(
            spark, event_id="e1", pcr="2", header="Valve", reference_month="1/4/2023"
        ),
    )
    assert collect_sorted_rows(
        store.read("downtime_events"), "event_id", "pcr", "header", "reference_month"
    ) == [
        ("e1", "2", "<b>Pump</b>", date(2023, 4, 1)),
        ("e2", None, None, MARCH),
    ]
    with pytest.raises(ValueError, match="no field colour"):
        set_calculated_fields(store, ["colour"])
