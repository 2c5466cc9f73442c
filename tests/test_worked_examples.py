"""Test the named queries on small synthetic datasets against hand-computed expected rows."""

from datetime import date, datetime

import pytest

from groundtime.cli import discover_queries
from groundtime.feeds.airlines import AMBRA, STEPPARA, VINDSKAR, ZUBRAVA
from tests.builders import (
    MARCH,
    NOON,
    make_drop_files,
    event,
    make_grid,
    interruption,
    make_feed_path,
    sheet,
    upload,
    write_tables,
)
from tests.compare import assert_same_rows

APRIL, JUNE = date(2023, 4, 1), date(2023, 6, 1)
LATER = datetime(2023, 4, 9)
LATEST = datetime(2023, 4, 10)
A, B, C = (make_feed_path(AMBRA, name) for name in "abc")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables. Omitted tables are empty."""
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    ).collect()


def day(number):
    return date(2023, 3, number)


def row(registration, start, **fields):
    return {"registration": registration, "start_date": start, **fields}


def make_event_sheet(path, *records, feed=AMBRA):
    sheet_name = feed.events.sheet if isinstance(feed.events.sheet, str) else "first"
    return sheet(path, make_grid(feed.events, *records), sheet_name)


def records(columns, *rows):
    return [dict(zip(columns.split(), values)) for values in rows]


def started(event_id, number, **fields):
    return event(
        event_id,
        **{
            "aircraft_id": "A",
            "start_date": day(number),
            "start_time": "08:00:00",
            **fields,
        },
    )


# Deliveries


def test_delivery_gaps(run):
    files = [
        *make_drop_files(
            A,
            "drop/x/NOBODY/2023/03/OOS_DATA.xlsx",
            make_feed_path(AMBRA, month="2022/02"),
        )
    ]
    files += records(
        "source_file delivered_at",
        (B, LATER),
        (make_feed_path(VINDSKAR), datetime(2023, 3, 30)),
    )
    actual = run("delivery_gaps", drop_files=files)
    assert_same_rows(
        [r for r in actual if not r.missing],
        [
            ("ambra", MARCH, 2, False, NOON, LATER, 8),
            ("vindskar", MARCH, 1, False, *[datetime(2023, 3, 30)] * 2, -2),
        ],
    )
    assert [r[2:] for r in actual if r.missing] == [(0, True, None, None, None)] * 136


def test_skipped_files(run):
    old_path = make_feed_path(AMBRA, month="2022/02")
    new_path = make_feed_path(AMBRA, month="2024/02")
    assert_same_rows(
        run(
            "skipped_files",
            drop_files=make_drop_files(
                A, old_path, new_path, "VINDSKAR/oos_data.xlsx", "2023/03/notes.txt"
            ),
        ),
        [
            (old_path, "ambra", NOON, "too_old"),
            (new_path, "ambra", NOON, "too_new"),
            ("VINDSKAR/oos_data.xlsx", "vindskar", NOON, "no_month"),
            ("2023/03/notes.txt", None, NOON, "other_name"),
        ],
    )


def test_header_drift(run):
    rows = sheet(A, [[" AC ", "x", "x", "y", "Station"]]) + sheet(
        B, [["too", "narrow"]]
    )
    rows += sheet(
        make_feed_path(AMBRA, month="2023/04"),
        [["banner"], ["y", "x", None, "ac", "z", "z"]],
    )
    assert_same_rows(
        run("header_drift", sheet_rows=rows),
        [
            ("ambra", "ac", True, 2, 0, 2, MARCH, APRIL),
            ("ambra", "station", True, 1, 1, 1, MARCH, MARCH),
            ("ambra", "x", False, 2, 0, 1, MARCH, APRIL),
            ("ambra", "y", False, 2, 0, 2, MARCH, APRIL),
            ("ambra", "z", False, 1, 1, 1, APRIL, APRIL),
        ],
    )


def test_feed_quality_report(run):
    reversed_event = row(
        "XA",
        "2/3/2023 9:00",
        release_date="2/3/2023 8:00",
        station="GRU",
        ata_chapter="5",
    )
    rows = make_event_sheet(A, reversed_event, reversed_event) + make_event_sheet(
        B, row(None, "28/2/2023"), row("XA", "soon")
    )
    assert_same_rows(
        run("feed_quality_report", sheet_rows=rows),
        [("ambra", MARCH, 2, 4, 1, 2, 2, 1, 2, 2, 2, 1)],
    )


def test_unreadable_cells(run):
    bad_date = row("XA", "31/2/2023 7:05", duration="long")
    rows = make_event_sheet(
        A, bad_date, row("XA", "1/3/2023", release_date="2/3/2023 noon", duration=" ")
    )
    assert_same_rows(
        [r[1:4] for r in run("unreadable_cells", sheet_rows=rows)],
        [
            (2, "ambra", "start_date"),
            (2, "ambra", "duration"),
            (3, "ambra", "release_time"),
        ],
    )


def test_unusable_report_sheets(run):
    (header,) = make_grid(AMBRA.pilot_reports)
    rows = (
        sheet(A, [header], "LOGBOOKS")
        + sheet(B, [["when", *header[1:]]], "LOGBOOKS")
        + make_event_sheet(C)
    )
    assert_same_rows(
        run(
            "unusable_report_sheets",
            sheet_rows=rows + make_event_sheet(make_feed_path(VINDSKAR), feed=VINDSKAR),
        ),
        [
            (B, "ambra", MARCH, "missing_column", ["reported date"]),
            (C, "ambra", MARCH, "no_sheet", []),
        ],
    )


def test_unknown_registrations(run):
    rows = make_event_sheet(
        A,
        row("XA-A", ""),
        row("xa a", ""),
        row("xa a", ""),
        row("?", ""),
        row(None, "1/3/2023"),
    )
    rows += make_event_sheet(make_feed_path(AMBRA, month="2023/04"), row("xa a", ""))
    fleet = records(
        "aircraft_id registration", ("2", "XA-A"), ("1", "XAA"), ("0", "-"), ("3", None)
    )
    assert_same_rows(
        run("unknown_registrations", sheet_rows=rows, aircraft=fleet),
        [("xa a", 3, 2, MARCH, APRIL, "1"), ("?", 1, 1, MARCH, MARCH, None)],
    )


def test_resent_corrections(run):
    unchanged = row("XB", "1/3/2023", station="GRU")
    rows = make_event_sheet(
        A,
        row("XA", "1/3/2023", station="gru", release_date="2/3/2023"),
        row("XA", "1/3/2023"),
        unchanged,
    )
    rows += make_event_sheet(B, row("XA", "1/3/2023"), unchanged) + make_event_sheet(
        C, row("XA", "1/3/2023", station="CGH")
    )
    files = [*make_drop_files(B, C), {"source_file": A, "delivered_at": LATER}]
    assert_same_rows(
        run("resent_corrections", sheet_rows=rows, drop_files=files),
        [
            (
                "ambra",
                "XA",
                day(1),
                "00:00:00",
                3,
                B,
                A,
                None,
                day(2),
                None,
                "00:00:00",
                None,
                "gru",
            )
        ],
    )


@pytest.fixture
def matched():
    """Return tables for four events: one with two interruptions, one with a pilot report, two duplicates with neither."""
    rows = make_event_sheet(
        A,
        *(
            row("XA", f"{day_of_month}/3/2023", ata_chapter="05")
            for day_of_month in (1, 3, 5, 5)
        ),
    )
    report = {"report_date": "3/3/2023", "registration": "XA", "ata_chapter": "5"}
    rows += sheet(A, make_grid(AMBRA.pilot_reports, report, report), "LOGBOOKS", 1)
    interruptions = [
        interruption(
            problem_id,
            AMBRA,
            registration=registration,
            ata_chapter="5",
            event_date=day(day_of_month),
        )
        for problem_id, registration, day_of_month in [
            (1, "XA", 1),
            (2, "XA", 1),
            (3, "XA", 4),
            (3, "XA", 4),
            (4, None, 5),
        ]
    ]
    return {"sheet_rows": rows, "interruptions": interruptions}


def test_match_coverage(run, matched):
    assert_same_rows(
        run("match_coverage", **matched), [("ambra", MARCH, 4, 1, 1, 1, 2, 0.25)]
    )


def test_unmatched_interruptions(run, matched):
    assert_same_rows(
        run("unmatched_interruptions", **matched),
        [
            (3, "ambra", MARCH, day(4), "XA", 3, A, 3, -1),
            (4, "ambra", MARCH, day(5), None, 0, None, None, None),
        ],
    )


def test_feed_zubrava(run):
    extra_fields = {
        "start_time": "10:00",
        "release_date": "1/3/2023",
        "release_time": "8:30",
        "action_text": " ",
    }
    included_row = row(
        " 901QZ ",
        "1/3/2023",
        event_type="U",
        ata_chapter="005",
        event_text=" a\r\nb",
        **extra_fields,
    )
    excluded_rows = [
        row("901QZ", "", event_type=event_type) for event_type in ("u", "U ", "S")
    ] + [row("904QZ", "", event_type="U")]
    path = make_feed_path(ZUBRAVA)
    rows = make_event_sheet(
        path,
        included_row,
        included_row,
        row("EW-903QZ", "?", event_type="U"),
        *excluded_rows,
        feed=ZUBRAVA,
    )
    expected_values = (
        MARCH,
        "EW-901QZ",
        day(1),
        "10:00:00",
        day(1),
        "08:30:00",
        -1.5,
        None,
        "005",
        " a<br />b",
        None,
    )
    assert_same_rows(
        run("feed_zubrava", sheet_rows=rows),
        [
            (path, 2, *expected_values),
            (path, 3, *expected_values),
            (path, 4, MARCH, "EW-903QZ", *[None] * 9),
        ],
    )


def blocks(*rows):
    return make_event_sheet(
        make_feed_path(STEPPARA),
        *records("registration category share", *rows),
        feed=STEPPARA,
    )


BLOCKS = blocks(
    (None, "Weather", "9"),
    (" P4 ", "Other", "0.5"),
    (None, "Parts unavailability", "n/a"),
    (None, "weather", "1"),
    ("P4", " OTHER ", "30"),
    (None, None, None),
    (None, "other", "2.5"),
    ("p4", "Extra time for troubleshooting", "1.0000000001"),
)


def test_pivot_contributions(run):
    assert_same_rows(
        [r[1:] for r in run("pivot_contributions", sheet_rows=BLOCKS)],
        [
            ("P4", 2, 11.0, 0.0, None, None, None),
            ("p4", 1, None, None, None, None, 100.0),
        ],
    )


def test_block_shape_check(run):
    assert_same_rows(
        [r[1:] for r in run("block_shape_check", sheet_rows=BLOCKS)],
        [
            (3, "P4", 5, 3, 3, 4, False),
            (6, "P4", 8, 2, 1, 4, False),
            (9, "p4", 9, 1, 1, 4, False),
        ],
    )
    assert [
        r.regular
        for r in run("block_shape_check", sheet_rows=blocks(("P4", "a"), (None, "b")))
    ] == [True]


def test_block_share_is_scaled_to_percent_only_if_exact_mean_is_at_most_one(run):
    # With floating-point rounding, the last three shares sum to slightly more than 3.
    shares = [
        ("A", "1.0000000000001"),
        ("B", "1"),
        ("C", "0.25"),
        ("D", "2.2"),
        (None, "0.7"),
        (None, "0.1"),
    ]
    actual = run(
        "feed_steppara",
        sheet_rows=blocks(
            *((registration, "other", share) for registration, share in shares)
        ),
    )
    assert {r.registration: round(r.pct_other) for r in actual} == {
        "A": 1,
        "B": 100,
        "C": 25,
        "D": 100,
    }


# Stored records


def test_store_integrity_audit(run):
    release_fields = {"release_date": day(1), "release_time": "10:00:00"}
    actual = run(
        "store_integrity_audit",
        aircraft=[{"aircraft_id": "A"}],
        downtime_events=[
            started("sound", 1, downtime_hours=2.5, **release_fields),
            started("off", 1, downtime_hours=2.501, **release_fields),
            started(
                "backwards", 2, downtime_hours=9.0, aircraft_id="B", **release_fields
            ),
            started("bare", 1, start_time="8:00", aircraft_id=None),
        ],
        fail_codes=[{"fail_code_id": "F"}],
        event_fail_codes=records(
            "link_id event_id fail_code_id", ("1", "sound", "F"), ("2", "sound", "F")
        ),
        event_root_codes=records("link_id event_id root_code_id", ("3", "gone", "R")),
        part_removals=records(
            "removal_id event_id name",
            ("4", "sound", None),
            ("5", "sound", None),
            ("6", None, "P"),
        ),
    )
    assert_same_rows(
        actual,
        [
            ("event", "off", "hours_mismatch"),
            ("event", "backwards", "reversed"),
            ("event", "backwards", "no_aircraft"),
            ("event", "bare", "no_aircraft"),
            ("event", "bare", "no_start"),
            ("fail_link", "2", "repeated"),
            ("root_link", "3", "no_event"),
            ("root_link", "3", "no_code"),
            ("removal", "6", "no_event"),
        ],
    )


def test_problem_link_audit(run):
    cases = [
        ("a", " 7.0", "XA ", 2),
        ("b", "7", "xa", 2),
        ("c", "7", None, 1),
        ("d", "8", "XA", 2),
    ]
    cases += [("e", "nan", "XA", 2), ("f", " ", "XA", 2)]
    events = [
        started(
            event_id, day_of_month, problem_id=problem_id, registration=registration
        )
        for event_id, problem_id, registration, day_of_month in cases
    ]
    interruptions = [
        interruption(
            7, AMBRA, registration="XA", event_date=day(2), record_type="OTHER"
        )
    ] * 2
    assert_same_rows(
        run("problem_link_audit", downtime_events=events, interruptions=interruptions),
        [
            ("a", " 7.0", 7, "ok", 0),
            ("b", "7", 7, "other_aircraft", 0),
            ("c", "7", 7, "other_date", -1),
            ("d", "8", 8, "unknown", None),
            ("e", "nan", None, "unreadable", None),
        ],
    )


def test_replacement_chains(run):
    events = [started("E1", 1), started("E2", 4), started("E3", 9)]
    events += [started("elsewhere", 9, aircraft_id="B"), event("?")]
    removals = records(
        "removal_id event_id name sn_off pn_on sn_on",
        ("r1", "E1", "P1", "S1", "P1", "S2"),
        ("r2", "E2", "P1", "S2", "P1", "S3"),
        ("r3", "E3", "P1", "S3", "P1", "N/A"),
        ("r4", "E3", "P1", "S3", None, None),
        ("r5", "E3", "P1", "N/A", None, None),
        ("r6", "elsewhere", "P1", "S3", None, None),
        ("r7", "?", "P1", "S3", None, None),
    )
    assert_same_rows(
        run("replacement_chains", downtime_events=events, part_removals=removals),
        [
            ("r1", "A", None, "r1", 0, None),
            ("r2", "A", "r1", "r1", 1, 3),
            ("r3", "A", "r2", "r1", 2, 5),
            ("r4", "A", "r2", "r1", 2, 5),
            ("r5", "A", None, "r5", 0, None),
            ("r6", "B", None, "r6", 0, None),
        ],
    )


STORE_TABLES = {
    "downtime_events": [
        started(
            "E1",
            5,
            airline="X",
            downtime_hours=6.0,
            chargeable=True,
            pct_other=50.0,
            pct_parts=0.0,
        ),
        started(
            "E2", 2, airline="X", downtime_hours=-1.0, issue_status=" ", pct_other=10.0
        ),
        started(
            "E3",
            1,
            airline="X",
            downtime_hours=2.0,
            issue_status="Open",
            pct_other=100.0,
            aircraft_id="B",
        ),
        event(
            "E4",
            airline="X",
            reference_month=APRIL,
            chargeable=True,
            issue_status="Open",
        ),
        event("E5", reference_month=JUNE, downtime_hours=4.0, pct_supplier=25.0),
        event("E6", reference_month=None),
    ],
    "fail_codes": records("fail_code_id name", ("F1", "Leak"), ("F2", "leak")),
    "event_fail_codes": records(
        "link_id event_id fail_code_id",
        *(
            ("1", "E1", "F1"),
            ("2", "E1", "F1"),
            ("3", "E1", "F2"),
            ("4", "E2", "F1"),
            ("5", "E3", None),
        ),
        *(("6", "E4", "F1"), ("7", "E5", "F1"), ("8", "E6", "F1"), ("9", "gone", "F1")),
    ),
    "root_codes": records(
        "root_code_id name supplier",
        ("R1", "SEAL", {"name": "ACME"}),
        ("R2", "PUMP", {"name": "ACME"}),
        ("R3", "HOSE", {"name": "Acme"}),
        ("R4", "WEAR", None),
    ),
    "event_root_codes": records(
        "link_id event_id root_code_id",
        *(
            ("1", "E1", "R1"),
            ("2", "E1", "R2"),
            ("3", "E1", "R3"),
            ("4", "E2", "R1"),
            ("5", "E3", "R4"),
        ),
        ("6", "E5", "unknown"),
    ),
    "part_removals": records(
        "removal_id event_id name sn_off pool rspl",
        ("1", "E1", "P1", "S1", True, False),
        ("2", "E1", "P1", "S1", False, True),
        ("3", "E1", "P1", "N/A", False, False),
        ("4", "E2", "P1", "S1", True, False),
        ("5", "E3", "P1", "S1", False, True),
        ("6", "E3", "N/A", "S2", False, False),
        ("7", "gone", "P1", "S3", True, True),
    ),
}

EXPECTED_STORE_RESULTS = {
    "downtime_rollup": [
        ("airline_month", "X", MARCH, 3, 2, 8.0, 6.0, 4.0),
        ("airline_month", "X", APRIL, 1, 0, 0.0, 0.0, None),
        ("airline_month", None, JUNE, 1, 0, 4.0, 0.0, 4.0),
        ("airline_month", None, None, 1, 0, 0.0, 0.0, None),
        ("airline", "X", None, 4, 2, 8.0, 6.0, 4.0),
        ("airline", None, None, 2, 0, 4.0, 0.0, 4.0),
        ("month", None, MARCH, 3, 2, 8.0, 6.0, 4.0),
        ("month", None, APRIL, 1, 0, 0.0, 0.0, None),
        ("month", None, JUNE, 1, 0, 4.0, 0.0, 4.0),
        ("month", None, None, 1, 0, 0.0, 0.0, None),
        ("total", None, None, 6, 2, 12.0, 6.0, 4.0),
    ],
    "cause_share_hours": [
        ("X", MARCH, "other", 2, 5.0, 75.0),
        ("X", MARCH, "parts", 0, 0.0, 0.0),
        (None, JUNE, "supplier", 1, 1.0, 25.0),
    ],
    "fail_code_trend": [
        ("Leak", MARCH, 2, 6.0, 2, 2),
        ("Leak", APRIL, 1, 0.0, 3, -1),
        ("Leak", JUNE, 1, 4.0, 2, 1),
        ("leak", MARCH, 1, 6.0, 1, 1),
    ],
    "supplier_scorecard": [
        ("ACME", 2, 1, 6.0, 6.0, 3.0, 4),
        ("Acme", 1, 1, 6.0, 6.0, 3.0, 3),
    ],
    "removal_reliability": [("P1", 4, 3, 1, 1, 0.5, 0.25, 8.0)],
    "review_backlog": [
        ("X", MARCH, 3, 2, 1, 0, 0, 6.0, day(2)),
        ("X", APRIL, 1, 0, 0, 1, 1, 0.0, None),
        (None, JUNE, 1, 1, 0, 0, 0, 4.0, None),
        (None, None, 1, 1, 0, 1, 0, 0.0, None),
    ],
    "event_dossiers": [
        (
            "E1",
            "X",
            None,
            MARCH,
            day(5),
            ["Leak", "leak"],
            ["HOSE", "PUMP", "SEAL"],
            ["ACME", "Acme"],
            ["P1"],
            3,
        ),
        ("E2", "X", None, MARCH, day(2), ["Leak"], ["SEAL"], ["ACME"], ["P1"], 1),
        ("E3", "X", None, MARCH, day(1), [], ["WEAR"], [], ["N/A", "P1"], 2),
        ("E4", "X", None, APRIL, None, ["Leak"], [], [], [], 0),
        ("E5", None, None, JUNE, None, ["Leak"], [], [], [], 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_STORE_RESULTS)
def test_store_reports_return_expected_rows(run, name):
    assert_same_rows(run(name, **STORE_TABLES), EXPECTED_STORE_RESULTS[name])


def test_top_downtime_chapters(run):
    chapter_hours = [
        ("05", 2.0),
        (" 5", 3.0),
        ("7", 0.0),
        (" ", 9.0),
        *((str(chapter), 1.5) for chapter in range(8, 18)),
    ]
    events = [
        event(str(i), airline="X", ata_chapter=ata, downtime_hours=hours)
        for i, (ata, hours) in enumerate(chapter_hours)
    ]
    events.append(event("no airline", ata_chapter="5", downtime_hours=1.0))
    # Of the ten tied chapters, "9" sorts last lexicographically and falls outside the top ten.
    tied_chapters = enumerate([*map(str, range(10, 18)), "8"], start=2)
    assert_same_rows(
        run("top_downtime_chapters", downtime_events=events),
        [
            ("X", "5", 1, 2, 5.0, 0.25, 0.25),
            *(
                ("X", ata, rank, 1, 1.5, 0.075, 0.175 + 0.075 * rank)
                for rank, ata in tied_chapters
            ),
        ],
    )


# Reviews


def test_review_field_changes(run):
    stored_event = event(
        "E1", header="<b>Pump</b>", pcr="1", jira="J", start_date=day(1)
    )
    base_row = {
        "event_id": "E1",
        "header": "Pump",
        "pcr": " ",
        "jira": "J ",
        "epr": "new",
        "chargeable": "Verdadeiro",
    }
    rows = upload(
        "a",
        base_row | {"start_date": "2/3/2023"},
        base_row | {"pcr": "2"},
        base_row | {"event_id": "unknown"},
    )
    assert_same_rows(
        run("review_field_changes", downtime_events=[stored_event], review_rows=rows),
        [
            ("E1", "jira", "J", "J ", "a", 2),
            ("E1", "epr", None, "new", "a", 2),
            ("E1", "chargeable", "false", "true", "a", 2),
            ("E1", "start_date", "2023-03-01", "2023-03-02", "a", 2),
        ],
    )


def test_review_conflicts(run):
    columns = "event_id pcr jira start_date chargeable"
    rows = upload(
        "a",
        *records(
            columns,
            ("E1", "x", None, "1/3/2023", "1"),
            ("E1", "X", "J", "2023-03-01", "True"),
        ),
    )
    rows += upload(
        "b",
        *records(columns, *[("E1", "y", " ", None, "1")] * 2, (None, "p"), (None, "q")),
    )
    assert_same_rows(
        run("review_conflicts", review_rows=rows),
        [("E1", "pcr", "x", "X", 3, 2), ("E1", "jira", None, "J", 1, 1)],
    )


def test_reverted_edits_matches_stored_rich_text_with_or_without_markup(run):
    header_edits = {
        "unchanged": ("<b>Pump</b>", "Pump"),
        "with markup": ("Valve", "<b>Pump</b>"),
        "plain": ("Valve", "Pump"),
        "edited last": ("Pump", "Valve"),
        "blank": ("Valve", None),
    }
    rows = upload(
        "b",
        *(
            {"event_id": event_id, "header": first}
            for event_id, (first, _) in header_edits.items()
        ),
        at=LATER,
    )
    rows += upload(
        "a",
        *(
            {"event_id": event_id, "header": second}
            for event_id, (_, second) in header_edits.items()
        ),
        at=LATEST,
    )
    assert_same_rows(
        run(
            "reverted_edits",
            downtime_events=[
                event(event_id, header="<b>Pump</b>") for event_id in header_edits
            ],
            review_rows=rows,
        ),
        [
            ("with markup", "header", "<b>Pump</b>", "Valve", "b", "a"),
            ("plain", "header", "Pump", "Valve", "b", "a"),
        ],
    )
