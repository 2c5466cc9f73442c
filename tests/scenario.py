"""One month of synthetic deliveries covering every ingest outcome and reject type."""

from datetime import date

from groundtime.feeds.airlines import AMBRA
from groundtime.plans.ingest import Deliveries, Rules
from groundtime.schemas import SCHEMAS
from groundtime.sources.dropzone import RunWindow
from tests.builders import (
    make_drop_files,
    event,
    make_grid,
    interruption,
    make_feed_path,
    put_file,
    sheet,
    make_text_workbook,
    upload,
    write_tables,
)

RULES = Rules(RunWindow(since=date(2023, 1, 1), run_date=date(2023, 4, 15)))

FIRST, RESENT, NARROW, GONE = (
    make_feed_path(AMBRA, name) for name in ("1 ø@", "2", "narrow", "gone")
)
OLD_RETRIED, OLD_IGNORED = (
    make_feed_path(AMBRA, name, month="2022/05") for name in ("retried", "ignored")
)


def row(registration, day, text="Leak"):
    return {
        "registration": registration,
        "start_date": f"{day}/3/2023 7:05",
        "ata_chapter": "5",
        "event_text": text,
    }


GRIDS = {
    FIRST: make_grid(
        AMBRA.events,
        row("XA-A", 1),
        row("XA-A", 2),
        row("XA-A", 2, "Twin"),
        row("XA-OLD", 3),
        row("XA-?", 4),
    ),
    RESENT: make_grid(AMBRA.events, row("XA-A", 1), row("XA-A", 5), row("XA-A", 5)),
    NARROW: [["a", "b"]],
    OLD_RETRIED: make_grid(AMBRA.events, row("XA-A", 6)),
    OLD_IGNORED: make_grid(AMBRA.events, row("XA-A", 7)),
}

EXPECTED_OUTCOMES = {
    (FIRST, 2, "already_loaded"),
    (FIRST, 3, "inserted"),
    (FIRST, 4, "duplicate"),
    (FIRST, 5, "out_of_scope"),
    (FIRST, 6, "unknown_aircraft"),
    (RESENT, 2, "duplicate"),
    (RESENT, 3, "inserted"),
    (OLD_RETRIED, 2, "inserted"),
}

EXPECTED_REJECTS = {
    (
        FIRST,
        "FAIL - DUPLICATED - AIRCRAFT THAT STARTED EVENT AT 2023-03-02 ALREADY EXISTS",
    ),
    (FIRST, "AC REGISTER DOES NOT EXIST"),
    (
        RESENT,
        "FAIL - DUPLICATED - AIRCRAFT THAT STARTED EVENT AT 2023-03-01 ALREADY EXISTS",
    ),
    (NARROW, "no_header"),
    (GONE, "file_missing"),
}


def write_scenario(output_dir):
    join_key = {
        "registration": "XA-A",
        "event_date": date(2023, 3, 2),
        "ata_chapter": "05",
    }
    stored_fields = {
        "aircraft_id": "A",
        "start_date": date(2023, 3, 1),
        "start_time": "07:05:00",
        "source_file": FIRST,
    }
    return write_tables(
        output_dir,
        drop_files=make_drop_files(*GRIDS),
        sheet_rows=[
            sheet_row
            for path, cells in GRIDS.items()
            for sheet_row in sheet(path, cells)
        ],
        run_ledger=[
            {"source_file": path, "kind": "reject", "error": "earlier"}
            for path in (OLD_RETRIED, GONE)
        ],
        aircraft=[
            {"aircraft_id": "A", "registration": "XA-A", "fleet_type": "E-JET E2"},
            {"aircraft_id": "B", "registration": "XA-OLD", "fleet_type": "ERJ"},
        ],
        interruptions=[
            interruption(10, AMBRA, **join_key),
            interruption(9, AMBRA, **join_key),
        ],
        downtime_events=[event("E1", **stored_fields)],
        review_rows=upload(
            "edits.xlsx",
            {"event_id": "E1", "start_date": "9/3/2023", "fail_code__name": "Leak"},
        ),
    )


def write_drop_zone(root, *paths):
    for path in paths or GRIDS:
        put_file(root, path, make_text_workbook(OOS=GRIDS[path]))
    return str(root)


def read_ingest_inputs(spark, data_dir):
    """Read the deliveries and the interruptions DataFrame from the Parquet tables in ``data_dir``."""
    drop_files_df = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{data_dir}/drop_files.parquet"
    )
    sheet_rows_df = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions_df = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    return Deliveries.from_tables(drop_files_df, sheet_rows_df), interruptions_df
