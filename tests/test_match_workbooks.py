"""Tests for exporting and importing match workbooks."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from groundtime.feeds.airlines import AMBRA, VINDSKAR
from groundtime.feeds.matching import MatchTables
from groundtime.plans.correlate import save_matches, load_matches
from groundtime.plans.match_workbooks import (
    COLUMNS,
    save_match_workbooks,
    write_match_workbooks,
)
from groundtime.sources.store import Store
from groundtime.sources.xlsx import Workbook
from tests.builders import MARCH, make_feed_path, put_file, table, make_text_workbook
from tests.compare import collect_sorted_rows

LONG_ID = 2**63 - 1
EDGE_CASE_TEXT = ' <b>&amp; "Проверка" 🔧\r\n\t_x000D_\x01 ' + "x" * 40_000 + "\r"


def match(feed, month, match_id):
    source_fields = {
        "source_file": make_feed_path(feed, month=f"2023/{month:02}"),
        "row_no": 2,
        "feed": feed.name,
    }
    return source_fields | {
        "reference_month": date(2023, month, 1),
        "match_id": match_id,
        "rule": "key",
        "event_text": EDGE_CASE_TEXT,
    }


@pytest.fixture
def store(spark, tmp_path):
    ambra_matches = [match(AMBRA, 3, n) for n in (9, 10, LONG_ID)] + [
        match(AMBRA, month, 1) for month in range(4, 10)
    ]
    rows_per_table = (ambra_matches + [match(VINDSKAR, 3, 5)], [match(AMBRA, 3, 7)])
    store = Store(spark, str(tmp_path / "store"))
    save_matches(
        store,
        MatchTables(
            *(
                table(spark, "interruption_matches", rows).drop("version")
                for rows in rows_per_table
            )
        ),
    )
    return store


def read_match_ids(folder):
    """Return match IDs by workbook and sheet, asserting that every sheet starts with the header."""
    ids_by_workbook = {}
    for path in folder.rglob("*.xlsx"):
        ids_by_sheet = ids_by_workbook[str(path.relative_to(folder))] = {}
        for _, row_no, sheet_name, cells in Workbook(path.read_bytes()).rows():
            assert (cells == COLUMNS) == (row_no == 1)
            ids_by_sheet[sheet_name] = (
                []
                if row_no == 1
                else [*ids_by_sheet[sheet_name], int(cells[COLUMNS.index("match_id")])]
            )
    return ids_by_workbook


def test_workbooks_round_trip_and_rerun_overwrites_only_selected_month(
    spark, store, tmp_path
):
    output_dir = tmp_path / "out"
    empty_df = table(spark, "sheet_rows", [])
    original_matches = collect_sorted_rows(load_matches(store).stacked())
    write_match_workbooks(store, empty_df, str(output_dir), rows_per_sheet=2)
    later_workbooks = {
        f"ambra/2023-{month:02}/matches-0.xlsx": {"INTER": [1], "PIREP": []}
        for month in range(4, 10)
    }
    assert read_match_ids(output_dir) == later_workbooks | {
        "ambra/2023-03/matches-0.xlsx": {"INTER": [9, 10], "PIREP": [7]},
        "ambra/2023-03/matches-1.xlsx": {"INTER": [LONG_ID], "PIREP": []},
        "vindskar/2023-03/matches-0.xlsx": {"INTER": [5]},
    }
    assert (
        collect_sorted_rows(
            save_match_workbooks(store, str(output_dir)).receipts, "error"
        )
        == [(None,)] * 8
    )
    assert collect_sorted_rows(load_matches(store).stacked()) == original_matches

    original_mtimes = {
        name: (output_dir / name).stat().st_mtime_ns for name in later_workbooks
    }
    save_matches(
        store,
        MatchTables(*(df.filter(col("match_id") == 10) for df in load_matches(store))),
    )
    write_match_workbooks(store, empty_df, str(output_dir), MARCH, rows_per_sheet=2)
    assert read_match_ids(output_dir) == later_workbooks | {
        "ambra/2023-03/matches-0.xlsx": {"INTER": [10], "PIREP": []},
        "ambra/2023-03/matches-1.xlsx": {"INTER": [], "PIREP": []},
        "vindskar/2023-03/matches-0.xlsx": {"INTER": []},
    }
    assert original_mtimes == {
        name: (output_dir / name).stat().st_mtime_ns for name in later_workbooks
    }


def test_workbook_import_overwrites_month_atomically_even_when_empty(
    spark, store, tmp_path
):
    def make_edited_workbook(month, *match_ids):
        rows = (
            [None] * (len(COLUMNS) - 3)
            + [n, "2", make_feed_path(AMBRA, month=f"2023/{month:02}")]
            for n in match_ids
        )
        return make_text_workbook(PIREP=[COLUMNS], INTER=[COLUMNS[::-1], *rows])

    # The invalid workbooks are synthetic test data.
    workbooks = {
        "03/matches-0": make_edited_workbook(3),
        "04/matches-0": make_edited_workbook(4, "77.0", "77"),
        "05/matches-0": make_edited_workbook(5, "2"),
        "05/matches-1": b"PK",
        "06/matches-0": make_edited_workbook(6, "2", "soon"),
        "07/matches-0": make_edited_workbook(4, "2"),
        "08/matches-0": make_text_workbook(INTER=[COLUMNS]),
        "09/matches-1": make_edited_workbook(9, "2"),
        "09/~$matches-0": b"lock",
    }
    for name, content in workbooks.items():
        put_file(tmp_path / "back", f"ambra/2023-{name}.xlsx", content)
    receipts = (
        save_match_workbooks(store, str(tmp_path / "back"))
        .receipts.orderBy("reference_month")
        .collect()
    )
    assert [row.error and row.error.split(".xlsx: ")[-1] for row in receipts] == [
        None,
        None,
        "BadZipFile: File is not a zip file",
        "INTER line 3: row_no and match_id must be whole numbers",
        "INTER line 2: source_file is not of this feed and month",
        "no sheet PIREP with a header",
        "a workbook is missing",
    ]
    assert collect_sorted_rows(
        load_matches(store).stacked(),
        "feed",
        F.month("reference_month"),
        "match_id",
        "rule",
    ) == [
        ("ambra", 4, 77, "manual"),
        *(("ambra", month, 1, "key") for month in range(5, 10)),
        ("vindskar", 3, 5, "key"),
    ]
