"""Tests for merging uploads based on the same export."""

from datetime import date, datetime

from groundtime.cli import EXIT_CODE_REJECTS, main
from groundtime.review.merge import MergedEdits
from groundtime.review.sheet import format_cells, sheet_lines
from groundtime.runtime.scratch import materialize
from groundtime.schemas import SHEET_COLUMNS
from groundtime.sources.store import Store
from groundtime.sources.tables import make_table_reader
from tests.builders import event, table, upload, write_tables
from tests.compare import collect_sorted_rows


def removal(event_id, serial="S1", name="P1"):
    flags = {"pool": False, "rspl": False}
    return {
        "removal_id": f"{event_id} {name}",
        "event_id": event_id,
        "name": name,
        "sn_off": serial,
        **flags,
    }


def line(event_id, **edits):
    return {
        "event_id": event_id,
        "header": "Pump",
        "removal__name": "P1",
        "removal__sn_off": "S1",
        **edits,
    }


def test_merge_preserves_concurrent_analyst_edits_and_changes_since_export(
    spark, tmp_path
):
    root_code_fields = {"root_code__name": "wear", "root_code__ata_chapter": "5"}
    early_upload = upload(
        "early",
        line(
            "e1",
            header="Valve",
            jira="J-1",
            fail_code__name="New",
            **root_code_fields,
            root_code__supplier__name="acme",
        ),
        line("e2", removal__sn_off="S2", start_date="9/3/2023", chargeable="True"),
        line("e3", header="Hose", removal__sn_off="S3"),
        line("e4", header="Seal", removal__name="P2", removal__sn_off=None),
        at=datetime(2023, 4, 1),
    )
    late_upload = upload(
        "a late one",
        line("e1", jira="J-2", fail_code__name="A", **root_code_fields),
        line("e2", removal__name=None, root_code__name="rust"),
        line("unknown", header="Lost", fail_code__name="Lost"),
        at=datetime(2023, 4, 2),
    )
    seed_dir = write_tables(
        tmp_path,
        downtime_events=[event(f"e{i}", header="<b>Pump</b>") for i in (1, 2, 3, 4)],
        fail_codes=[{"fail_code_id": "a", "name": "A"}],
        root_codes=[{"root_code_id": "w", "name": "wear", "ata_chapter": "5"}],
        event_fail_codes=[
            {"link_id": code, "event_id": "e1", "fail_code_id": code}
            for code in ("a", "orphan")
        ],
        event_root_codes=[{"link_id": "w", "event_id": "e1", "root_code_id": "w"}],
        part_removals=[
            *map(removal, ("e1", "e2", "e3", "e4")),
            removal("e1", name="N/A"),
        ],
        review_rows=early_upload + late_upload,
    )
    store = Store(spark, str(tmp_path / "store"), seed_dir)
    post_export_draft = store.draft()
    headers = {"e1": "<b>Pump</b>", "e2": "<b>Pump</b>", "e3": "Seal", "e4": "Seal"}
    events = [event(event_id, header=header) for event_id, header in headers.items()]
    post_export_draft.replace(
        "downtime_events", table(spark, "downtime_events", events)
    )
    post_export_draft.replace(
        "part_removals", store.read("part_removals").filter("event_id != 'e3'")
    )
    store.publish(post_export_draft)

    sheet_args = [
        "--sheets",
        f"{seed_dir}/review_rows.parquet",
        "--sheet-format",
        "parquet",
    ]
    assert (
        main(
            [
                "merge",
                "--store",
                store.root,
                "--seed",
                seed_dir,
                *sheet_args,
                "--exported-version",
                "0",
            ]
        )
        == EXIT_CODE_REJECTS
    )
    store.move_to()
    columns = ["entity", "event_id", "name", "field", "value", "source_file", "status"]
    assert set(collect_sorted_rows(store.read("merge_outcomes"), *columns)) == {
        ("event", "e1", None, "header", "Valve", "early", "applied"),
        ("event", "e1", None, "jira", "J-2", "a late one", "contested"),
        ("event", "e2", None, "start_date", "2023-03-09", "early", "applied"),
        ("event", "e2", None, "chargeable", "true", "early", "applied"),
        ("event", "e3", None, "header", "Hose", "early", "held"),
        ("event", "e4", None, "header", "Seal", "early", "already_stored"),
        ("fail_link", "e1", "A", "listed", "false", None, "applied"),
        ("fail_link", "e1", "New", "listed", "true", "early", "applied"),
        ("root_link", "e2", "RUST", "listed", "true", "a late one", "applied"),
        ("root_code", None, "WEAR", "supplier_name", "ACME", "early", "applied"),
        ("removal", "e2", "P1", "sn_off", "S2", "early", "applied"),
        ("removal", "e2", "P1", "listed", "false", None, "held"),
        ("removal", "e3", "P1", "sn_off", "S3", "early", "held"),
        ("removal", "e4", "P1", "listed", "false", None, "applied"),
        ("removal", "e4", "P2", "listed", "true", "early", "applied"),
        ("removal", "e4", "P2", "pool", "false", "early", "applied"),
        ("removal", "e4", "P2", "rspl", "false", "early", "applied"),
    }
    assert collect_sorted_rows(
        store.read("downtime_events"),
        "event_id",
        "header",
        "jira",
        "start_date",
        "chargeable",
    ) == [
        ("e1", "Valve", "J-2", None, False),
        ("e2", "<b>Pump</b>", None, date(2023, 3, 9), True),
        ("e3", "Seal", None, None, False),
        ("e4", "Seal", None, None, False),
    ]
    removals = collect_sorted_rows(
        store.read("part_removals"), "event_id", "name", "sn_off"
    )
    assert removals == [
        ("e1", "N/A", "S1"),
        ("e1", "P1", "S1"),
        ("e2", "P1", "S2"),
        ("e4", "P2", None),
    ]
    fail_code_links = store.read("event_fail_codes").join(
        store.read("fail_codes"), "fail_code_id", "left"
    )
    assert collect_sorted_rows(fail_code_links, "name") == [("New",), (None,)]
    root_code_links = store.read("event_root_codes").join(
        store.read("root_codes"), "root_code_id", "full"
    )
    assert collect_sorted_rows(
        root_code_links, "event_id", "name", "supplier.name"
    ) == [("e1", "wear", "ACME"), ("e2", "RUST", None)]


def test_unedited_export_yields_no_edits_despite_normalization(spark, odd_dir):
    read_table = make_table_reader(spark, odd_dir)
    metadata_exprs = [
        "'sheet' AS source_file",
        "monotonically_increasing_id() AS row_no",
        "localtimestamp() AS uploaded_at",
    ]
    sheet = materialize(
        format_cells(sheet_lines(read_table)).selectExpr(
            *metadata_exprs, *SHEET_COLUMNS
        )
    )
    assert (
        not sheet.isEmpty()
        and MergedEdits(sheet, read_table, read_table).outcomes.collect() == []
    )
