"""Test exporting review sheets and applying edited uploads."""

import csv
import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace

from groundtime.plans import apply, export
from groundtime.plans.apply import batched_change_sink
from groundtime.plans.sql import APPLY_REVIEW
from groundtime.review.sync import ENTITIES
from groundtime.review.uploads import (
    MalformedSheetError,
    read_csv_uploads,
    read_workbook_uploads,
)
from groundtime.schemas import SHEET_COLUMNS
from groundtime.sources.store import Store, create_temp_store
from tests.builders import (
    event,
    put_file,
    table,
    make_text_workbook,
    upload,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted_rows


def links(id_column, **codes_by_event):
    return [
        {"link_id": e + code, "event_id": e, id_column: code}
        for e, codes in codes_by_event.items()
        for code in codes
    ]


@pytest.fixture
def clean_tables(tmp_path):
    removal = {"event_id": "e1", "sn_off": "S1", "pool": True, "rspl": False}
    return write_tables(
        tmp_path / "tables",
        downtime_events=[
            event(
                "e1",
                header='<b>Pump</b><br>"leak",\r\n\\',
                chargeable=True,
                jira=" 007",
                start_date=date(2023, 3, 9),
            ),
            event("e2", header="<i>Valve</i>"),
            event("e3", start_date=date(2023, 3, 2), airline="AIR"),
        ],
        fail_codes=[{"fail_code_id": name, "name": name} for name in "ABCD"],
        event_fail_codes=links("fail_code_id", e1="AB", e2="C", e3="D"),
        root_codes=[
            {
                "root_code_id": "R",
                "name": "WEAR",
                "ata_chapter": "05",
                "supplier": {"supplier_id": "S", "name": "ACME"},
            }
        ],
        event_root_codes=links("root_code_id", e1="R"),
        part_removals=[
            {"removal_id": f"r{n}", "name": f"P{n}", **removal} for n in (1, 2, 3)
        ],
    )


def snapshot_store(store):
    """Return each entity's sorted records, with code references resolved to names and generated IDs masked."""
    tables = {name: store.read(entity.table) for name, entity in ENTITIES.items()}
    for kind in ("fail", "root"):
        join_key = f"{kind}_code_id"
        names_df = tables[f"{kind}_code"].select(join_key, "name")
        tables[f"{kind}_link"] = (
            tables[f"{kind}_link"].join(names_df, join_key, "left").drop(join_key)
        )
    tables["root_code"] = tables["root_code"].withColumn(
        "supplier", col("supplier.name")
    )
    return {
        name: collect_sorted_rows(
            df.withColumn(id_column, regexp_replace(id_column, r"-\w{32}$", "-new"))
        )
        for name, df in tables.items()
        for id_column in [ENTITIES[name].id_column]
    }


def test_apply_sheet_applies_edits_and_is_idempotent(spark, clean_tables):
    store = create_temp_store(spark, clean_tables)
    root_cause = {
        "root_code__name": " chafing",
        "root_code__ata_chapter": "5.9",
        "root_code__supplier__name": "bolts",
    }
    upload_rows = upload(
        "edits",
        {
            "event_id": "e1",
            "jira": " ",
            "fail_code__name": "B",
            "removal__name": "P1",
            "removal__sn_off": "N/A",
        },
        {
            "event_id": "e1",
            "jira": "lost",
            "fail_code__name": "E",
            "removal__name": "P8",
            **root_cause,
        },
        {"event_id": "e1", "fail_code__name": "E", "removal__name": "P9"},
        {"event_id": "e2", "header": "Valve", "start_date": "soon"},
        {"event_id": "e4", "fail_code__name": "A"},
        {},
    )
    sheet_df = table(spark, "review_rows", upload_rows)
    assert set(
        collect_sorted_rows(
            apply.apply_sheet(store, sheet_df), "entity", "action", "event_id", "name"
        )
    ) == {
        ("event", "updated", "e1", None),
        ("fail_code", "inserted", None, "E"),
        ("fail_link", "inserted", "e1", "E"),
        ("fail_link", "deleted", "e1", "A"),
        ("fail_link", "deleted", "e2", "C"),
        ("supplier", "inserted", None, "BOLTS"),
        ("root_code", "inserted", None, "CHAFING"),
        ("root_link", "inserted", "e1", "CHAFING"),
        ("root_link", "deleted", "e1", "WEAR"),
        ("removal", "updated", "e1", "P1"),
        *(("removal", "deleted", "e1", name) for name in ("P2", "P3")),
        *(("removal", "inserted", "e1", name) for name in ("P8", "P9")),
    }
    patched_df = store.read("downtime_events").filter(col("event_id") == "e1")
    assert collect_sorted_rows(patched_df, "jira", "chargeable") == [(" 007", False)]
    root_links_df = store.read("event_root_codes").join(
        store.read("root_codes"), "root_code_id"
    )
    suppliers_df = root_links_df.select("ata_chapter", "supplier.supplier_id").join(
        store.read("suppliers"), "supplier_id"
    )
    assert collect_sorted_rows(suppliers_df, "ata_chapter", "name") == [("05", "BOLTS")]
    assert collect_sorted_rows(
        store.read("review_outcomes").filter(col("row_no") > 3),
        "row_no",
        "success",
        "errors",
    ) == [
        (4, True, []),
        (5, True, ["INVALID_DATE:start_date"]),
        (6, False, ["UNKNOWN_ID"]),
        (7, False, ["MISSING_ID"]),
    ]
    assert apply.apply_sheet(store, sheet_df).isEmpty()


def test_replaying_uploads_matches_applying_them_sequentially(spark, odd_dir):
    uploads_df = spark.read.parquet(f"{odd_dir}/review_rows.parquet")
    sequential_store = create_temp_store(spark, odd_dir)
    replay_store = create_temp_store(spark, odd_dir)
    first_seen_df = uploads_df.groupBy("source_file").agg(
        F.min("uploaded_at").alias("at")
    )
    for source_file, _ in first_seen_df.orderBy("at", "source_file").collect():
        apply.apply_sheet(
            sequential_store, uploads_df.filter(col("source_file") == source_file)
        )
    apply.replay_uploads(replay_store, uploads_df)
    assert snapshot_store(replay_store) == snapshot_store(sequential_store)


@pytest.mark.parametrize("sheet_format", ["csv", "xlsx"])
def test_uploading_unedited_export_of_clean_data_is_noop(
    spark, clean_tables, tmp_path, sheet_format
):
    store = create_temp_store(spark, clean_tables)
    path = str(tmp_path / "export")
    if sheet_format == "csv":
        export.export_sheet(store.read, path, file_format="csv")
        sheet_df = read_csv_uploads(spark, path)
    else:
        export.export_workbooks(store.read, path)
        sheet_df = read_workbook_uploads(spark, path)
    assert collect_sorted_rows(sheet_df.groupBy("event_id").count()) == [
        ("e1", 6),
        ("e2", 1),
        ("e3", 1),
    ]
    assert sheet_df.agg(F.min("row_no")).first()[0] == 2
    assert apply.apply_sheet(store, sheet_df).isEmpty()


def test_reads_csv_saved_by_spreadsheet_application(spark, tmp_path):
    with open(
        tmp_path / "edited.csv", "w", encoding="utf-8-sig", newline=""
    ) as csv_file:
        writer = csv.DictWriter(csv_file, list(SHEET_COLUMNS))
        writer.writeheader()
        writer.writerows(
            [
                {
                    "event_id": "#1",
                    "header": 'a,\n"b"',
                    "corrective_action_document": "last",
                },
                {"name": "x"},
            ]
        )
    sheet_df = read_csv_uploads(spark, str(tmp_path / "edited.csv"))
    assert collect_sorted_rows(
        sheet_df, "row_no", "event_id", "header", "corrective_action_document"
    ) == [
        (2, "#1", 'a,\n"b"', "last"),
        (3, None, None, None),
    ]


def test_export_is_timestamped_and_sorted_by_start_across_files(
    spark, clean_tables, tmp_path, as_if_large
):
    path = export.build_export_path(str(tmp_path), datetime(2023, 4, 1, 9, 5))
    assert path.endswith("2023_04_01T09_05_00_000000")
    export.export_sheet(create_temp_store(spark, clean_tables).read, path)
    sheet_df = spark.read.parquet(path).orderBy(
        "_metadata.file_name", "_metadata.row_index"
    )
    assert [row.event_id for row in sheet_df.collect()] == ["e3", *["e1"] * 6, "e2"]


def test_empty_date_range_exports_sheet_with_all_columns(spark, clean_tables, tmp_path):
    export.export_sheet(
        create_temp_store(spark, clean_tables).read,
        str(tmp_path / "none"),
        last=date(2001, 1, 1),
    )
    sheet_df = spark.read.parquet(str(tmp_path / "none"))
    assert (
        sheet_df.columns == list(SHEET_COLUMNS)
        and len(sheet_df.columns) == 50
        and sheet_df.isEmpty()
    )


def test_upload_accepts_reordered_columns_but_rejects_missing_columns(spark, tmp_path):
    header = list(SHEET_COLUMNS)[::-1]
    put_file(
        tmp_path, "moved.xlsx", make_text_workbook(S=[header, [None] * 49 + ["e1"]])
    )
    put_file(
        tmp_path,
        "short.xlsx",
        make_text_workbook(S=[[name for name in header if name != "fail_code__name"]]),
    )
    assert collect_sorted_rows(
        read_workbook_uploads(spark, f"{tmp_path}/moved.xlsx"), "row_no", "event_id"
    ) == [(2, "e1")]
    with pytest.raises(
        MalformedSheetError, match="short.xlsx: no column fail_code__name"
    ):
        read_workbook_uploads(spark, str(tmp_path))


def test_change_batches_fill_to_batch_size_with_unique_sparse_records(
    spark, clean_tables, tmp_path
):
    store = Store(spark, str(tmp_path / "store"), clean_tables)
    sheet_df = table(
        spark,
        "review_rows",
        upload(
            "edits", *({"event_id": "e3", "fail_code__name": f"N{n}"} for n in range(7))
        ),
    )
    apply.write_change_batches(store, sheet_df, batch_size=2)
    batches_df = apply.write_change_batches(store, sheet_df, batch_size=3)

    assert store.read("change_batches").count() == batches_df.distinct().count() == 15
    fail_codes_df = batches_df.filter(col("entity") == "fail_code")
    assert collect_sorted_rows(fail_codes_df.groupBy("batch").count()) == [
        (0, 3),
        (1, 3),
        (2, 1),
    ]
    assert collect_sorted_rows(
        batches_df.filter(col("action") == "deleted"), "record"
    ) == [('{"link_id":"e3D"}',)]
    inserted = [
        json.loads(row.record)
        for row in batches_df.filter(col("action") == "inserted").collect()
    ]
    linked_code_ids = {
        record["fail_code_id"] for record in inserted if "link_id" in record
    }
    assert linked_code_ids == {
        record["fail_code_id"] for record in inserted if "name" in record
    }


def test_change_batches_include_every_sheet_change(spark, odd_dir):
    summary_df = batched_change_sink(spark, odd_dir, batch_size=10)
    expected_sql = f"""SELECT entity, action, count(*) AS records, (count(*) + 9) // 10 AS batches,
        least(count(*), 10) AS largest_batch FROM ({APPLY_REVIEW}) GROUP BY entity, action"""
    assert assert_matches_sql(summary_df, expected_sql, odd_dir) > 0
