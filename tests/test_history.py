"""Tests for event version history and point-in-time reads."""

from datetime import date, datetime

from pyspark.sql.functions import col

from groundtime.plans.apply import apply_event_fields
from groundtime.plans.history import read_events_as_of, record_uploads
from groundtime.plans.sql import EVENT_HISTORY
from groundtime.sources.store import create_temp_store
from tests.builders import event, table, upload, write_tables
from tests.compare import assert_matches_sql, collect_sorted_rows

MONDAY, TUESDAY, WEDNESDAY = (datetime(2023, 4, day, 9) for day in (3, 4, 5))


def test_out_of_order_and_duplicate_uploads_match_single_run_history(spark, odd_dir):
    uploads = spark.read.parquet(f"{odd_dir}/review_rows.parquet")
    store = create_temp_store(spark, odd_dir)
    source_files = sorted(
        {row.source_file for row in uploads.select("source_file").collect()}
    )
    record_uploads(store, uploads.filter(col("source_file").isin(source_files[1::2])))
    record_uploads(store, uploads)
    assert assert_matches_sql(
        store.read("event_history").drop("reference_month"), EVENT_HISTORY, odd_dir
    )


def test_late_arriving_upload_is_inserted_in_order_after_store_updates(spark, tmp_path):
    seed_events = [
        event("e1", header="<b>Pump</b>"),
        event("e2", reference_month=date(2023, 1, 1)),
    ]
    store = create_temp_store(
        spark, write_tables(tmp_path, downtime_events=seed_events)
    )
    review_rows = upload(
        "b",
        {"event_id": "e1", "header": "Pump"},
        {"event_id": "e3", "pcr": "9"},
        at=TUESDAY,
    )
    review_rows += upload(
        "c", {"event_id": "e1", "pcr": "1", "chargeable": "True"}, at=WEDNESDAY
    )
    review_rows += upload("d", {"event_id": "e1"}, at=WEDNESDAY)
    record_uploads(store, table(spark, "review_rows", review_rows))
    assert collect_sorted_rows(
        store.read("event_history").dropna(subset="upload"), "upload"
    ) == [("c",), ("d",)]

    apply_event_fields(store, table(spark, "review_rows", review_rows[2:]))
    draft = store.draft()
    draft.append("downtime_events", table(spark, "downtime_events", [event("e3")]))
    store.publish(draft)
    record_uploads(
        store,
        table(
            spark,
            "review_rows",
            upload("a", {"event_id": "e1", "header": "Valve"}, at=MONDAY),
        ),
    )

    columns = [
        "event_id",
        "version",
        "valid_from",
        "valid_to",
        "upload",
        "changed_fields",
        "header",
        "pcr",
    ]
    assert collect_sorted_rows(store.read("event_history"), *columns) == [
        ("e1", 0, None, MONDAY, None, [], "<b>Pump</b>", None),
        ("e1", 1, MONDAY, TUESDAY, "a", ["header"], "Valve", None),
        ("e1", 2, TUESDAY, WEDNESDAY, "b", ["header"], "Pump", None),
        ("e1", 3, WEDNESDAY, WEDNESDAY, "c", ["chargeable", "pcr"], "Pump", "1"),
        ("e1", 4, WEDNESDAY, None, "d", ["chargeable"], "Pump", "1"),
        ("e2", 0, None, None, None, [], None, None),
        ("e3", 0, None, TUESDAY, None, [], None, None),
        ("e3", 1, TUESDAY, None, "b", ["pcr"], None, "9"),
    ]
    assert list(store.rewritten["event_history"]) == ["2023-03-01"]

    def collect_as_of(timestamp):
        return collect_sorted_rows(
            read_events_as_of(store, timestamp),
            "event_id",
            "header",
            "pcr",
            "chargeable",
        )

    assert collect_as_of(datetime(2023, 1, 1))[0] == ("e1", "<b>Pump</b>", None, False)
    assert collect_as_of(MONDAY)[0] == ("e1", "Valve", None, False)
    assert collect_as_of(WEDNESDAY) == [
        ("e1", "Pump", "1", False),
        ("e2", None, None, False),
        ("e3", None, "9", False),
    ]
