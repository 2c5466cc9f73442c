"""Tests that streaming jobs restarted after each micro-batch match a single batch run."""

import random
from datetime import date, datetime
from functools import partial
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from groundtime.feeds.airlines import AMBRA
from groundtime.plans.ingest import (
    Rules,
    get_loaded_rows,
    flag_recovered_rows,
    register_aircraft,
)
from groundtime.schemas import SCHEMAS
from groundtime.sources.dropzone import RunWindow
from groundtime.sources.ledgers import open_rejects
from groundtime.sources.store import Store
from groundtime.sources.tables import stream_table, make_table_reader
from groundtime.streaming import maintain, runner, sql
from groundtime.streaming.ingest import (
    get_delivery_status,
    ingest_deliveries,
    watch_folder,
)
from tests import scenario
from tests.builders import (
    make_drop_files,
    event,
    make_grid,
    make_feed_path,
    put_file,
    sheet,
    table,
    make_text_workbook,
    upload,
    write_table,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.scenario import FIRST, GONE, NARROW, OLD_IGNORED, OLD_RETRIED, RESENT, RULES

DELIVERY_BATCHES = [(RESENT, NARROW), (FIRST, OLD_RETRIED, OLD_IGNORED)]
EXPECTED_INSERTS = {
    (path, row_no)
    for path, row_no, outcome in scenario.EXPECTED_OUTCOMES
    if outcome == "inserted"
}
# A stream cannot know that a file will never arrive, so the missing file keeps its previous reject reason.
REJECTS = scenario.EXPECTED_REJECTS - {(GONE, "file_missing")} | {(GONE, "earlier")}


@pytest.mark.parametrize(
    ("job", "source", "result", "statement"),
    [
        (
            maintain.patch_events,
            "review_rows",
            "patched_events",
            sql.STREAM_REVIEW_UPLOADS,
        ),
        (
            maintain.backfill_problems,
            "interruptions",
            "backfilled_problems",
            sql.STREAM_INTERRUPTION_BACKFILL,
        ),
        (
            maintain.total_downtime,
            "downtime_events",
            "downtime_totals",
            sql.STREAM_DOWNTIME_TOTALS,
        ),
    ],
    ids=["patches", "backfill", "totals"],
)
def test_out_of_order_micro_batches_match_batch_result(
    spark, odd_dir, tmp_path, job, source, result, statement
):
    rows = pq.read_table(f"{odd_dir}/{source}.parquet").to_pylist()
    random.Random(4).shuffle(rows)
    for batch_id in range(3):
        write_table(
            tmp_path / f"{source}.parquet" / f"{batch_id}.parquet",
            source,
            rows[batch_id::3],
        )
        store = Store(spark, str(tmp_path / "store"), odd_dir)
        job(
            store, stream_table(spark, str(tmp_path), source), interval=None
        ).awaitTermination()
    assert store.version == 3
    assert (
        assert_matches_sql(
            store.read(result).drop("reference_month"), statement, odd_dir
        )
        > 0
    )


def test_batch_replay_after_failure_is_idempotent(spark, tmp_path):
    write_table(tmp_path / "file_history.parquet", "file_history", [{"file_key": "a"}])
    store = Store(spark, str(tmp_path / "store"))

    def publish_then_fail(batch_df, marks):
        draft = store.draft()
        draft.append("file_history", batch_df)
        store.publish(draft, marks)
        raise InterruptedError("stopped for the test")

    def run_stream():
        query = runner.start(
            stream_table(spark, str(tmp_path), "file_history"),
            store,
            "job",
            publish_then_fail,
            None,
        )
        query.awaitTermination()
        return query

    with pytest.raises(StreamingQueryException):
        run_stream()
    assert run_stream().lastProgress.numInputRows == 1
    assert collect_sorted_rows(store.read("file_history")) == [("a",)]


def test_batch_is_retried_after_concurrent_commit(spark, tmp_path):
    write_table(tmp_path / "file_history.parquet", "file_history", [{"file_key": "a"}])
    store, concurrent_store = (Store(spark, str(tmp_path / "store")) for _ in range(2))

    def publish_with_conflict(batch_df, marks):
        draft = store.draft()
        draft.append("file_history", batch_df)
        if not concurrent_store.version:
            concurrent_store.publish(concurrent_store.draft(), {"rival": 1})
        store.publish(draft, marks)

    stream_df = stream_table(spark, str(tmp_path), "file_history")
    runner.start(
        stream_df, store, "job", publish_with_conflict, interval=None
    ).awaitTermination()
    assert (
        collect_sorted_rows(store.read("file_history")) == [("a",)]
        and "rival" in store.marks
    )


def test_incremental_ingest_loads_each_event_once_and_keeps_all_rejects(
    spark, tmp_path
):
    seed_dir = scenario.write_scenario(tmp_path / "tables")
    readers = [
        partial(make_table_reader(spark, seed_dir), name)
        for name in ("sheet_rows", "interruptions")
    ]
    for batch_id, paths in enumerate(
        [DELIVERY_BATCHES[0], (RESENT, RESENT, *DELIVERY_BATCHES[1])]
    ):
        write_table(
            tmp_path / "drop_files.parquet" / f"{batch_id}.parquet",
            "drop_files",
            make_drop_files(*paths),
        )
        store = Store(spark, str(tmp_path / "store"), seed_dir)
        stream_df = stream_table(spark, str(tmp_path), "drop_files")
        ingest_deliveries(
            store, stream_df, *readers, RULES, interval=None
        ).awaitTermination()
    assert (
        set(collect_sorted_rows(get_loaded_rows(store), "source_file", "row_no"))
        == EXPECTED_INSERTS
    )
    assert store.read("downtime_events").count() == 1 + len(EXPECTED_INSERTS)
    assert set(collect_sorted_rows(open_rejects(store))) == REJECTS


def test_watch_folder_reads_each_file_once_across_restarts(spark, tmp_path):
    seed_dir = scenario.write_scenario(tmp_path / "tables")
    root = tmp_path / "drop zone"
    # Synthetic unreadable files.
    corrupt_files = {
        make_feed_path(AMBRA, "empty"): b"",
        make_feed_path(AMBRA, "cut [1] 100%"): b"PK\x03\x04",
    }
    for path, content in corrupt_files.items():
        put_file(root, path, content)
    for paths in DELIVERY_BATCHES:
        scenario.write_drop_zone(root, *paths)
        store = Store(spark, str(tmp_path / "store"), seed_dir)
        query = watch_folder(
            store,
            str(root),
            partial(make_table_reader(spark, seed_dir), "interruptions"),
            RULES,
            interval=None,
        )
        query.awaitTermination()

    assert collect_sorted_rows(
        store.read("ingest_outcomes"), "source_file", "row_no", "outcome"
    ) == sorted(scenario.EXPECTED_OUTCOMES)
    assert collect_sorted_rows(open_rejects(store)) == sorted(
        REJECTS | {(path, "unreadable") for path in corrupt_files}
    )
    assert len(list(root.rglob("*.xlsx"))) == len(scenario.GRIDS) + len(corrupt_files)


def test_processed_files_are_archived_when_configured(spark, tmp_path, settings):
    settings({"spark.sql.streaming.fileSource.cleaner.numThreads": "0"})
    seed_dir = scenario.write_scenario(tmp_path / "tables")
    root = tmp_path / "zone"
    archive_dir = tmp_path / "archive"
    store = Store(spark, str(tmp_path / "store"), seed_dir)
    interruptions_df = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{seed_dir}/interruptions.parquet"
    )
    for path in (RESENT, OLD_RETRIED):
        scenario.write_drop_zone(root, path)
        watch_folder(
            store, str(root), lambda: interruptions_df, RULES, None, str(archive_dir)
        ).awaitTermination()
    assert not (root / RESENT).exists()
    assert next(archive_dir.rglob(RESENT)).is_file()


def test_loads_hidden_folders_and_retries_rejects_only_when_enabled(spark, tmp_path):
    seed_dir = scenario.write_scenario(tmp_path / "tables")
    root = tmp_path / "zone"
    store = Store(spark, str(tmp_path / "store"), seed_dir)
    interruptions_df = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{seed_dir}/interruptions.parquet"
    )

    def run_and_get_loaded_files(**options):
        watch_folder(
            store, str(root), lambda: interruptions_df, RULES, interval=None, **options
        ).awaitTermination()
        return {row.source_file for row in get_loaded_rows(store).collect()}

    resent, late, unregistered = (
        make_feed_path(AMBRA, month=f"2023/03/{folder}")
        for folder in ("_resent", ".late", "_new")
    )
    put_file(
        root,
        resent,
        make_text_workbook(OOS=make_grid(AMBRA.events, scenario.row("XA-A", 10))),
    )
    put_file(
        root,
        unregistered,
        make_text_workbook(OOS=make_grid(AMBRA.events, scenario.row("XA-NEW", 12))),
    )
    assert run_and_get_loaded_files() == {resent}

    fleet = [
        {"aircraft_id": name, "registration": f"XA-{name}", "fleet_type": "E-JET E2"}
        for name in ("A", "NEW")
    ]
    write_table(tmp_path / "tables" / "aircraft.parquet", "aircraft", fleet)
    put_file(
        root,
        late,
        make_text_workbook(OOS=make_grid(AMBRA.events, scenario.row("XA-A", 11))),
    )
    assert run_and_get_loaded_files() == {resent, late}
    assert run_and_get_loaded_files() == {resent, late} and store.version == 2

    assert run_and_get_loaded_files(retry_rejects=True) == {resent, late, unregistered}
    assert unregistered not in {
        row.source_file for row in open_rejects(store).collect()
    }


def test_patch_is_compared_with_preceding_value_regardless_of_arrival_order(
    spark, tmp_path
):
    cases = {
        "echo": ("<b>Pump</b>", ["Pump", None, "Pump"], "<b>Pump</b>"),
        "there and back": ("<b>Pump</b>", ["Valve", "Pump", None], "Pump"),
        "plain": ("Pump", ["Pump", "Valve", "Pump"], "Pump"),
        "new markup": ("Pump", ["<i>Seal</i>", "Seal", "Seal"], "<i>Seal</i>"),
    }
    event_cases = {
        f"{name} {order}": (order, *case)
        for name, case in cases.items()
        for order in permutations(range(3))
    }
    seed_events = [
        event(event_id, header=header)
        for event_id, (_, header, _, _) in event_cases.items()
    ]
    store = Store(
        spark,
        str(tmp_path / "store"),
        write_tables(tmp_path / "tables", downtime_events=seed_events),
    )
    for batch_id in range(3):
        rows = [
            upload(
                f"upload {index}",
                {"event_id": event_id, "header": patches[index]},
                at=datetime(2023, 4, index + 1),
            )[0]
            for event_id, (order, _, patches, _) in event_cases.items()
            for index in [order[batch_id]]
        ]
        write_table(
            tmp_path / "review_rows.parquet" / f"{batch_id}.parquet",
            "review_rows",
            rows,
        )
        maintain.patch_events(
            store, stream_table(spark, str(tmp_path), "review_rows"), None
        ).awaitTermination()
    expected = {
        event_id: final_header for event_id, (*_, final_header) in event_cases.items()
    }
    assert (
        dict(collect_sorted_rows(store.read("patched_events"), "event_id", "header"))
        == expected
    )


def test_retry_without_new_files_recovers_events_once_after_aircraft_is_registered(
    spark, tmp_path
):
    seed_dir = scenario.write_scenario(tmp_path / "tables")
    readers = [
        partial(make_table_reader(spark, seed_dir), name)
        for name in ("sheet_rows", "interruptions")
    ]

    def run_ingest():
        store = Store(spark, str(tmp_path / "store"), seed_dir)
        stream_df = stream_table(spark, seed_dir, "drop_files")
        ingest_deliveries(
            store, stream_df, *readers, RULES, interval=None, retry_rejects=True
        ).awaitTermination()
        return store, set(
            collect_sorted_rows(
                flag_recovered_rows(store), "source_file", "row_no", "recovered"
            )
        )

    store, initial_rows = run_ingest()
    assert (
        initial_rows == {(*row, False) for row in EXPECTED_INSERTS}
        and set(collect_sorted_rows(open_rejects(store))) == scenario.EXPECTED_REJECTS
    )
    new_aircraft = {
        "aircraft_id": "C",
        "registration": "XA-?",
        "fleet_type": "E-JET E2",
    }
    register_aircraft(store, table(spark, "aircraft", [new_aircraft]))
    for _ in range(2):
        store, current_rows = run_ingest()
        assert (
            current_rows == initial_rows | {(FIRST, 6, True)}
            and store.read("downtime_events").count() == len(current_rows) + 1
        )
        assert set(
            collect_sorted_rows(open_rejects(store))
        ) == scenario.EXPECTED_REJECTS - {(FIRST, "AC REGISTER DOES NOT EXIST")}
    run_log_df = store.read("run_log").filter(col("feed") == "all").orderBy("run_at")
    assert [(run.inserted, run.status) for run in run_log_df.collect()] == [
        (3, "failed"),
        (1, "failed"),
        (0, "failed"),
    ]


@pytest.mark.parametrize("source", ["table", "folder", "archived folder"])
def test_file_delivered_two_months_early_stays_pending_then_loads_once(
    spark, tmp_path, settings, source
):
    settings({"spark.sql.streaming.fileSource.cleaner.numThreads": "0"})
    june_path = make_feed_path(AMBRA, month="2023/06")
    cells = make_grid(AMBRA.events, scenario.row("XA-A", 9))
    fleet = [{"aircraft_id": "A", "registration": "XA-A", "fleet_type": "E-JET E2"}]
    seed_dir = write_tables(
        tmp_path / "tables",
        aircraft=fleet,
        drop_files=make_drop_files(june_path),
        sheet_rows=sheet(june_path, cells),
    )
    read_sheet_rows, read_interruptions = (
        partial(make_table_reader(spark, seed_dir), name)
        for name in ("sheet_rows", "interruptions")
    )
    root = tmp_path / "zone"
    archive_dir = str(tmp_path / "archive") if source == "archived folder" else None
    put_file(root, june_path, make_text_workbook(OOS=cells))

    def run_and_get_status(month):
        store = Store(spark, str(tmp_path / "store"), seed_dir)
        config = Rules(RunWindow(RULES.window.since, date(2023, month, 15)))
        if source == "table":
            stream_df = stream_table(spark, seed_dir, "drop_files")
            ingest_deliveries(
                store, stream_df, read_sheet_rows, read_interruptions, config, None
            ).awaitTermination()
        else:
            put_file(
                root,
                f"note {month}.txt",
                b"Spark archives a file when the next one comes.",
            )
            watch_folder(
                store, str(root), read_interruptions, config, None, archive_dir
            ).awaitTermination()
        assert open_rejects(store).isEmpty()
        status = collect_sorted_rows(
            get_delivery_status(store),
            "source_file",
            "taken_on",
            "event_rows",
            "inserted",
            "rejected",
        )
        return (
            status,
            store.read("ingest_outcomes").count(),
            store.read("pending_files").count(),
        )

    for month in (3, 4) if archive_dir else (4,):
        assert run_and_get_status(month) == ([(june_path, None, 0, 0, False)], 0, 1)
    assert (root / june_path).exists() == (not archive_dir)
    for month in (6, 7):
        assert run_and_get_status(month) == (
            [(june_path, date(2023, 6, 15), 1, 1, False)],
            1,
            0,
        )
