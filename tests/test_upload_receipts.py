"""Tests for sequentially applying edited workbooks from an inbox."""

import os
import random
from collections import Counter
from datetime import datetime

import pytest

from groundtime.plans.apply import apply_workbooks, upload_change_log
from groundtime.review.uploads import list_workbooks
from groundtime.schemas import SHEET_COLUMNS
from groundtime.sources.store import Draft, Store
from tests.builders import event, put_file, make_text_workbook, upload, write_tables
from tests.compare import collect_sorted_rows
from tests.one_by_one import apply_uploads_sequentially

RECEIPT_COLUMNS = [
    "status",
    "data_rows",
    "failed_rows",
    "inserted",
    "updated",
    "deleted",
]


@pytest.fixture
def busy_dir(tmp_path):
    """Write many uploads that repeatedly delete, recreate and restore a few records, some of them duplicated."""
    rng = random.Random(5)

    def sample_fields(**choices):
        return {name: rng.choice(values) for name, values in choices.items()}

    def make_review_row():
        return sample_fields(
            event_id=[*event_ids, *["e0"] * 20, None, "unknown"],
            header=[None, "Pump", "<b>Pump</b>", "<i>Pump</i>", "Valve"],
            fail_code__name=[None, "A", "A", "A", "B", "New"],
            root_code__name=[None, "WEAR", "WEAR", "RUST"],
            root_code__ata_chapter=[None, None, "5", "6"],
            root_code__supplier__name=[None, None, "ACME", "BOLTS"],
            removal__name=[None, *["P1"] * 5, "P2"],
            removal__sn_off=[None, None, "S1", "S2"],
            removal__sn_on=[None, None, None, "S3"],
        )

    event_ids = [f"e{n}" for n in range(40)]
    timestamps = (datetime(2023, 4, rng.randint(1, 9)) for _ in range(150))
    uploads = [
        upload(f"u{n}", *(make_review_row() for _ in range(3)), at=ts)
        for n, ts in enumerate(timestamps)
    ]
    removal_choices = {
        "event_id": event_ids,
        "name": ["P1", "P1", None],
        "sn_off": [None, "S1"],
        "pool": [False],
        "rspl": [False],
    }
    return write_tables(
        tmp_path,
        downtime_events=[
            event(event_id, **sample_fields(header=[None, "", "<b>Pump</b>"]))
            for event_id in event_ids
        ],
        fail_codes=[
            {"fail_code_id": code, "name": code[0]} for code in ("A1", "A2", "B")
        ],
        root_codes=[
            {"root_code_id": n, "name": "WEAR", "ata_chapter": n} for n in ("05", "06")
        ],
        event_fail_codes=[
            sample_fields(
                link_id=[str(n)],
                event_id=event_ids,
                fail_code_id=["A1", "A2", "B", "?"],
            )
            for n in range(90)
        ],
        part_removals=[
            sample_fields(removal_id=[str(n)], **removal_choices) for n in range(120)
        ],
        review_rows=[row for rows in uploads for row in rows],
    )


@pytest.mark.parametrize("tables", ["busy_dir", "odd_dir"])
def test_upload_change_log_matches_sequential_reference(
    request, spark, as_if_large, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = Counter()
    for name, _, *change, record_count in upload_change_log(spark, data_dir).collect():
        actual[name, *change] += record_count
    expected = apply_uploads_sequentially(data_dir)
    assert (
        actual
        == {
            (name, *change): n
            for name, result in expected.items()
            for change, n in result.changes.items()
        }
        != {}
    )


def workbook(*rows, without=None):
    header = [
        name
        for name in [*sorted(SHEET_COLUMNS), "station", "my notes"]
        if name != without
    ]
    return make_text_workbook(
        Review=[header, *([row.get(name) for name in header] for row in rows)],
        Spare=[["x"]],
    )


def test_applies_workbooks_once_in_order_and_rejects_unreadable_files(
    spark, tmp_path, monkeypatch
):
    seed_dir = write_tables(
        tmp_path / "tables",
        downtime_events=[event("e1", header="<b>Pump</b>")],
        fail_codes=[{"fail_code_id": "A", "name": "A"}],
        event_fail_codes=[
            {"link_id": link_id, "event_id": "e1", "fail_code_id": "A"}
            for link_id in "12"
        ],
    )
    base_row = {"event_id": "e1", "root_code__name": "wear"}
    first = workbook(
        base_row | {"header": "Valve", "root_code__supplier__name": "acme"},
        {},
        {"event_id": "e9"},
    )
    second = workbook(
        base_row
        | {
            "header": "Pump",
            "root_code__supplier__name": "bolts",
            "fail_code__name": "A",
        }
    )
    # Ordered by modification time, oldest first. The malformed files are synthetic.
    files = {
        "z.xlsx": first,
        "cut.xlsx": first[: len(first) // 2],
        "narrow.xlsx": workbook({"event_id": "e1"}, without="removal__name"),
        "blank.xlsx": make_text_workbook(Review=[]),
        "desk/a.xlsx": second,
        "again.xlsx": second,
        "station.xlsx": workbook(
            base_row | {"fail_code__name": "A", "station": "HUB", "my notes": "?"}
        ),
    }
    inbox = tmp_path / "inbox"
    for minute, (name, content) in enumerate(files.items()):
        put_file(inbox, name, content)
        os.utime(inbox / name, (0, 60 * minute))

    store = Store(spark, str(tmp_path / "store"), seed_dir)
    receipts_df = apply_workbooks(store, *list_workbooks(spark, str(inbox)))
    assert collect_sorted_rows(receipts_df, "source_file", *RECEIPT_COLUMNS) == [
        ("again.xlsx", "applied", 1, 0, 0, 0, 0),
        ("blank.xlsx", "unreadable", 0, 0, 0, 0, 0),
        ("cut.xlsx", "unreadable", 0, 0, 0, 0, 0),
        ("desk/a.xlsx", "applied", 1, 0, 2, 2, 0),
        ("narrow.xlsx", "unreadable", 0, 0, 0, 0, 0),
        ("station.xlsx", "applied", 1, 0, 0, 1, 0),
        ("z.xlsx", "applied", 2, 1, 3, 1, 2),
    ]
    assert (
        dict(collect_sorted_rows(receipts_df, "source_file", "error"))["narrow.xlsx"]
        == "no column removal__name"
    )
    assert collect_sorted_rows(store.read("downtime_events"), "header", "station") == [
        ("Pump", "HUB")
    ]
    assert collect_sorted_rows(store.read("suppliers"), "name") == [
        ("ACME",),
        ("BOLTS",),
    ]
    assert collect_sorted_rows(store.read("root_codes"), "name", "supplier.name") == [
        ("WEAR", "BOLTS")
    ]
    assert collect_sorted_rows(store.read("event_fail_codes"), "fail_code_id") == [
        ("A",)
    ]
    failed_df = store.read("review_outcomes").filter("NOT success")
    assert collect_sorted_rows(failed_df, "source_file", "row_no", "errors") == [
        ("z.xlsx", 4, ["UNKNOWN_ID"])
    ]
    assert {name: (inbox / name).read_bytes() for name in files} == files

    monkeypatch.setattr(
        Draft, "append", lambda *_: pytest.fail("There is nothing new to write.")
    )
    assert (
        apply_workbooks(store, *list_workbooks(spark, str(inbox))).isEmpty()
        and store.version == 1
    )
