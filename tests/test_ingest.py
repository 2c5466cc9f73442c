"""Tests for the correlate, ingest and close jobs against a store that persists across runs."""

import dataclasses
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from groundtime.cli import main
from groundtime.feeds.airlines import AMBRA, BUILT_IN
from groundtime.plans import close
from groundtime.plans.correlate import (
    correlate,
    save_match_sheets,
    save_matches,
    load_matches,
    write_match_sheets,
)
from groundtime.plans.ingest import Deliveries, Rules, ingest, ingest_period
from groundtime.schemas import SCHEMAS
from groundtime.sources.dropzone import RunWindow, list_month_folders
from groundtime.sources.ledgers import extend_history, open_rejects
from groundtime.sources.store import Draft, Store
from tests import scenario
from tests.builders import (
    MARCH,
    NOON,
    make_drop_files,
    make_grid,
    interruption,
    make_feed_path,
    put_file,
    sheet,
    table,
    make_text_workbook,
    write_table,
)
from tests.compare import collect_sorted_rows
from tests.scenario import RULES, read_ingest_inputs


@pytest.fixture
def tables(tmp_path):
    return scenario.write_scenario(tmp_path / "tables")


@pytest.fixture
def store(spark, tables, tmp_path):
    return Store(spark, str(tmp_path / "store"), tables)


def stop(*_):
    raise InterruptedError("stopped for the test")


def test_ingest_is_atomic_and_idempotent_across_restarts(
    spark, tables, store, monkeypatch
):
    original_replace = Draft.replace
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            Draft,
            "replace",
            lambda *args: (
                stop() if args[1] == "reject_ledger" else original_replace(*args)
            ),
        )
        ingest(store, *read_ingest_inputs(spark, tables), RULES)
    store = Store(spark, store.root, tables)
    assert store.read("downtime_events").count() == 1
    assert collect_sorted_rows(open_rejects(store), "error") == [("earlier",)] * 2

    outcomes = ingest(store, *read_ingest_inputs(spark, tables), RULES, NOON)
    assert (
        set(collect_sorted_rows(outcomes, "source_file", "row_no", "outcome"))
        == scenario.EXPECTED_OUTCOMES
    )
    assert set(collect_sorted_rows(open_rejects(store))) == scenario.EXPECTED_REJECTS
    assert collect_sorted_rows(
        store.read("run_log").filter(col("feed").isin("all", "zubrava"))
    ) == [
        (NOON, "all", 8, 3, 1, 2, 1, 1, 4, "failed"),
        (NOON, "zubrava", 0, 0, 0, 0, 0, 0, 0, "up_to_date"),
    ]
    events = store.read("downtime_events")
    assert events.select("event_id").dropna().distinct().count() == events.count() == 4
    matched_events = events.dropna(subset="problem_id")
    assert collect_sorted_rows(
        matched_events, "problem_id", "airline", "chargeable"
    ) == [("9", AMBRA.airline, False)]

    rerun_outcomes = ingest(store, *read_ingest_inputs(spark, tables), RULES)
    assert collect_sorted_rows(
        rerun_outcomes.filter(col("source_file") == scenario.FIRST), "row_no", "outcome"
    ) == [
        (2, "already_loaded"),
        (3, "already_loaded"),
        (4, "duplicate"),
        (5, "out_of_scope"),
        (6, "unknown_aircraft"),
    ]
    assert set(collect_sorted_rows(open_rejects(store))) == scenario.EXPECTED_REJECTS
    assert collect_sorted_rows(store.read("downtime_events")) == collect_sorted_rows(
        events
    )
    assert collect_sorted_rows(store.read("file_history")) == [
        (make_feed_path(AMBRA, name),) for name in ("1 oa", "2", "narrow")
    ]
    assert store.read("run_log").count() == 14


def test_folder_ingest_matches_table_ingest_and_leaves_source_files_unchanged(
    spark, tables, store, tmp_path
):
    root = tmp_path / "2021" / "VINDSKAR zone"
    scenario.write_drop_zone(root)
    # Synthetic corrupt files.
    corrupt_files = {
        make_feed_path(AMBRA, "empty"): b"",
        make_feed_path(AMBRA, "cut"): b"PK\x03\x04",
    }
    for path, content in {**corrupt_files, "drop/notes.txt": b"ignored"}.items():
        put_file(root, path, content)
    original_contents = {path: path.read_bytes() for path in root.rglob("*.*")}

    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{tables}/interruptions.parquet"
    )
    outcomes = ingest(
        store, Deliveries.from_folder(spark, str(root)), interruptions, RULES
    )
    assert (
        set(collect_sorted_rows(outcomes, "source_file", "row_no", "outcome"))
        == scenario.EXPECTED_OUTCOMES
    )
    assert set(
        collect_sorted_rows(open_rejects(store))
    ) == scenario.EXPECTED_REJECTS | {(path, "unreadable") for path in corrupt_files}
    assert {path: path.read_bytes() for path in root.rglob("*.*")} == original_contents


def test_corrected_file_clears_reject_ledger(spark, tables, store, tmp_path):
    root = tmp_path / "zone"
    scenario.write_drop_zone(root, scenario.OLD_RETRIED, scenario.OLD_IGNORED)
    put_file(root, scenario.GONE, (root / scenario.OLD_IGNORED).read_bytes())
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{tables}/interruptions.parquet"
    )
    ingest(store, Deliveries.from_folder(spark, str(root)), interruptions, RULES)
    assert open_rejects(store).isEmpty()
    assert collect_sorted_rows(
        store.read("run_log").filter(col("feed") == "all"), "inserted", "status"
    ) == [(2, "sent")]


def test_ingest_uses_manual_edits_to_saved_matches(spark, tables, store):
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{tables}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{tables}/interruptions.parquet"
    )
    correlate(store, sheet_rows, interruptions)
    matches = load_matches(store)
    save_matches(
        store,
        matches._replace(
            interruptions=matches.interruptions.filter(col("match_id") != 9)
        ),
    )
    outcomes = ingest(
        store, read_ingest_inputs(spark, tables)[0], load_matches(store), RULES
    )
    assert collect_sorted_rows(
        outcomes.filter(col("outcome") == "inserted"), "problem_id"
    ) == [("10",), (None,), (None,)]


def test_correlate_overwrites_only_selected_feeds_and_months(spark, odd_dir, tmp_path):
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{odd_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{odd_dir}/interruptions.parquet"
    )
    store = Store(spark, str(tmp_path))
    correlate(store, sheet_rows, interruptions)
    all_matches = load_matches(store).stacked()
    in_scope = (col("feed") == "firnhorn") & (col("reference_month") == MARCH)
    assert not all_matches.filter(in_scope).isEmpty()

    correlate(
        store, sheet_rows, interruptions.limit(0), MARCH, BUILT_IN.only("firnhorn")
    )
    assert collect_sorted_rows(load_matches(store).stacked()) == collect_sorted_rows(
        all_matches.filter(~in_scope)
    )
    correlate(store, sheet_rows, interruptions, MARCH)
    assert collect_sorted_rows(load_matches(store).stacked()) == collect_sorted_rows(
        all_matches
    )


def test_close_resumes_on_later_day_without_repeating_completed_steps(
    spark, tables, store, tmp_path, monkeypatch
):
    review_rows = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{tables}/review_rows.parquet"
    )
    inputs = (*read_ingest_inputs(spark, tables), review_rows)
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(close, "export_sheet", stop)
        close.close_month(store, *inputs, RULES, output_dir, "March")

    for day in (16, 17):
        store = Store(spark, store.root)
        config = Rules(dataclasses.replace(RULES.window, run_date=date(2023, 4, day)))
        assert collect_sorted_rows(
            close.close_month(store, *inputs, config, output_dir, "March")
        ) == [
            (date(2022, 5, 1), 1, 1, 0, 0, 1, 0),
            (MARCH, 3, 2, 0, 1, 3, 0),
        ]
        assert store.version == 4 and len(list((tmp_path / "out").iterdir())) == 1


def test_skip_seen_skips_processed_files_but_retries_rejected_files(
    spark, tables, store
):
    draft = store.draft()
    seen_files = [scenario.FIRST, scenario.NARROW, scenario.OLD_RETRIED]
    extend_history(draft, table(spark, "drop_files", make_drop_files(*seen_files)))
    draft.replace(
        "reject_ledger", open_rejects(store).filter(col("source_file") != scenario.GONE)
    )
    store.publish(draft)
    outcomes = ingest(
        store,
        *read_ingest_inputs(spark, tables),
        dataclasses.replace(RULES, skip_seen=True),
    )
    assert {row.source_file for row in outcomes.collect()} == {
        scenario.RESENT,
        scenario.OLD_RETRIED,
    }


def make_matched_event(month, name="a"):
    """Return the sheet rows of a single-event file and its matching interruption."""
    fields = {
        "registration": "XA-A",
        "event_date": date(2023, 3, 2),
        "ata_chapter": "5",
    }
    rows = sheet(
        make_feed_path(AMBRA, name, f"2023/{month:02}"),
        make_grid(AMBRA.events, scenario.row("XA-A", 2)),
    )
    return rows, [
        interruption(month, AMBRA, reference_month=date(2023, month, 1), **fields)
    ]


@pytest.mark.parametrize("other_files", [0, 3])
def test_correlate_month_is_independent_of_other_delivered_files(
    spark, tmp_path, other_files
):
    (listed_rows, interruptions), (unlisted_rows, _) = make_matched_event(
        3
    ), make_matched_event(3, "unlisted")
    other_paths = (make_feed_path(AMBRA, str(i), "2023/05") for i in range(other_files))
    write_table(
        tmp_path / "drop_files.parquet",
        "drop_files",
        make_drop_files(make_feed_path(AMBRA), *other_paths),
    )
    write_table(
        tmp_path / "sheet_rows.parquet", "sheet_rows", listed_rows + unlisted_rows
    )
    write_table(tmp_path / "problems.parquet", "interruptions", interruptions)
    input_args = [
        "--decoded",
        str(tmp_path),
        "--interruptions",
        str(tmp_path / "problems.parquet"),
    ]
    main(
        [
            "correlate",
            "--store",
            str(tmp_path / "store"),
            *input_args,
            "--month",
            "2023-03",
        ]
    )
    assert (
        load_matches(Store(spark, str(tmp_path / "store"))).interruptions.count() == 2
    )


def test_close_loads_rejected_file_no_longer_in_drop_zone(
    spark, tables, store, tmp_path
):
    write_table(tmp_path / "tables" / "drop_files.parquet", "drop_files", [])
    inputs = (*read_ingest_inputs(spark, tables), table(spark, "review_rows", []))
    monthly_summary = close.close_month(
        store, *inputs, RULES, str(tmp_path / "out"), "March"
    )
    assert collect_sorted_rows(monthly_summary, "reference_month", "new_events") == [
        (date(2022, 5, 1), 1),
        (MARCH, 0),
    ]


def test_match_sheet_import_overwrites_only_covered_months(spark, store, tmp_path):
    def correlate_month(month):
        rows, interruptions = make_matched_event(month)
        correlate(
            store,
            table(spark, "sheet_rows", rows),
            table(spark, "interruptions", interruptions),
        )

    correlate_month(2)
    correlate_month(3)
    write_match_sheets(store, str(tmp_path / "sheets"))
    february_csv, march_csv = sorted(
        (tmp_path / "sheets" / "interruption_matches").rglob("*.csv")
    )
    assert (february_csv.parent.name, march_csv.parent.name) == (
        "sheet=ambra_2023-02",
        "sheet=ambra_2023-03",
    )
    february_csv.write_text(february_csv.read_text().splitlines()[0])
    correlate_month(4)
    save_match_sheets(store, str(tmp_path / "sheets"))
    assert collect_sorted_rows(load_matches(store).interruptions, "match_id") == [
        (3,),
        (4,),
    ]

    march_csv.write_text(march_csv.read_text().replace("2023-03-01", "2023-04-01"))
    with pytest.raises(ValueError, match="2023-04-01"):
        save_match_sheets(store, str(tmp_path / "sheets"))


def test_ingest_scans_sheet_rows_once_and_rerun_does_not_duplicate_narratives(
    spark, tables, store, tmp_path
):
    drop_files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{tables}/drop_files.parquet"
    )
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{tables}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{tables}/interruptions.parquet"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def count_stored_narratives():
        columns_per_file = (
            pq.ParquetFile(path).read().to_pydict()
            for path in (tmp_path / "store").rglob("*.parquet")
        )
        return sum(
            len(columns.get("event_description", [])) for columns in columns_per_file
        )

    deliveries = Deliveries.from_tables(
        drop_files, sheet_rows.mapInArrow(track_rows_read, sheet_rows.schema)
    )
    for run_count in (1, 2):
        ingest(store, deliveries, interruptions, RULES)
        assert (rows_read.value, count_stored_narratives()) == (
            run_count * sheet_rows.count(),
            3,
        )


def test_lists_only_month_folders_matching_layout_and_run_window(spark, tmp_path):
    month_by_folder = {
        "2023/01": 1,
        "2023/05/late/again": 5,
        "2023/04/2025/01": 4,
        "2023/02/_old/.hidden": 2,
    }
    expected = {
        make_feed_path(AMBRA, month=folder): date(2023, month, 1)
        for folder, month in month_by_folder.items()
    }
    expected[make_feed_path(AMBRA).replace("1 - NORTH", "_[any] 100%")] = MARCH
    excluded_folders = ("2022/12", "2023/06", "2023/4", "old/2023/04", "2022/03/2023")
    excluded_paths = [
        make_feed_path(AMBRA, month=folder) for folder in excluded_folders
    ]
    excluded_paths += [
        make_feed_path(AMBRA).replace(*replacement)
        for replacement in [("AMBRA LINHAS", "SKERRY"), ("drop/", "spare/")]
    ]
    plain_files = [
        "drop/notes.txt",
        "drop/1 - NORTH/VINDSKAR",
        "drop/1 - NORTH/ZUBRAVA/2023/03",
    ]
    for path in (*expected, *excluded_paths, *plain_files):
        put_file(tmp_path, path, b"")

    def list_file_months(window, root=tmp_path, **options):
        files = list_month_folders(
            spark, str(root), window, [feed.airline for feed in BUILT_IN], **options
        )
        return dict(collect_sorted_rows(files, "source_file", "folder_month"))

    assert list_file_months(RULES.window) == expected
    mid_april_window = RunWindow(date(2023, 4, 2), date(2023, 4, 15))
    assert list(
        list_file_months(mid_april_window, tmp_path / "drop", zone="").values()
    ) == [date(2023, 5, 1)]
    assert list_file_months(RunWindow(date(2024, 1, 1), date(2023, 4, 15))) == {}


def test_ingest_period_reads_month_folders_and_returns_one_receipt_per_file(
    spark, tables, store, tmp_path
):
    root = scenario.write_drop_zone(tmp_path / "zone")
    future_path, past_path, corrupt_path = (
        make_feed_path(AMBRA, month=f"2023/04{suffix}")
        for suffix in ("/2025/01", "/2022", "")
    )
    for path in (future_path, past_path, corrupt_path.replace("OOS_DATA", "NOTES")):
        put_file(
            tmp_path / "zone",
            path,
            make_text_workbook(OOS=make_grid(AMBRA.events, scenario.row("XA-A", 20))),
        )
    # Synthetic corrupt file.
    put_file(tmp_path / "zone", corrupt_path, b"PK")

    receipts = ingest_period(store, root, read_ingest_inputs(spark, tables)[1], RULES)
    april = date(2023, 4, 1)
    assert {name: tuple(rest) for name, *rest in receipts.collect()} == {
        scenario.FIRST: ("ambra", MARCH, MARCH, 5, 1, True),
        scenario.RESENT: ("ambra", MARCH, MARCH, 2, 1, True),
        scenario.NARROW: ("ambra", MARCH, MARCH, 0, 0, True),
        future_path: ("ambra", april, date(2025, 1, 1), 1, 1, False),
        corrupt_path: ("ambra", april, april, 0, 0, True),
        scenario.OLD_RETRIED: ("ambra", None, date(2022, 5, 1), 1, 1, False),
        scenario.GONE: ("ambra", None, MARCH, 0, 0, True),
    }
    assert set(
        collect_sorted_rows(open_rejects(store))
    ) == scenario.EXPECTED_REJECTS | {(corrupt_path, "unreadable")}
    assert store.read("file_history").count() == 5
