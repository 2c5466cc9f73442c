"""Test store version publishing and scratch storage."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from threading import Barrier

import pytest

from groundtime.plans.apply import apply_sheet
from groundtime.plans.snapshot import compact
from groundtime.review.sheet import sheet_lines
from groundtime.review.sync import ENTITIES
from groundtime.runtime.scratch import (
    get_checkpoint_root,
    materialize,
    materialize_all,
    scratch_scope,
)
from groundtime.runtime.session import apply_runtime_defaults
from groundtime.schemas import SCHEMAS
from groundtime.sources.store import ConcurrentWriteError, Store
from groundtime.sources.tables import read_source, make_table_reader
from tests.builders import MARCH, event, table, upload, write_tables
from tests.compare import assert_same_rows, collect_sorted_rows


def codes(spark, *names):
    return table(
        spark, "fail_codes", [{"fail_code_id": name, "name": name} for name in names]
    )


def list_partitions(folder):
    return sorted(
        name for name in os.listdir(folder.removeprefix("file:")) if "=" in name
    )


def test_draft_is_isolated_until_published_and_old_versions_remain_readable(
    spark, tmp_path
):
    seed_dir = write_tables(tmp_path / "seed", fail_codes=[{"name": "seeded"}])
    root = str(tmp_path / "my store")
    store = Store(spark, root, seed_dir)
    draft = store.draft()
    draft.append("fail_codes", codes(spark, "added"))
    assert collect_sorted_rows(
        Store(spark, root, seed_dir).read("fail_codes"), "name"
    ) == [("seeded",)]

    store.publish(draft, {"job": 7})
    draft = store.draft()
    draft.replace("fail_codes", codes(spark, "only"))
    store.publish(draft)
    assert collect_sorted_rows(
        Store(spark, root, seed_dir).read("fail_codes"), "name"
    ) == [("only",)]
    assert collect_sorted_rows(
        Store(spark, root, version=1).read("fail_codes"), "name"
    ) == [("added",), ("seeded",)]
    assert Store(spark, root).marks == {"job": 7}


def test_second_concurrent_writer_cannot_publish(spark, tmp_path):
    first_store = Store(spark, str(tmp_path))
    second_store = Store(spark, str(tmp_path))
    first_store.publish(first_store.draft(), {"by": "one"})
    with pytest.raises(ConcurrentWriteError):
        second_store.publish(second_store.draft(), {"by": "other"})
    assert Store(spark, str(tmp_path)).marks == {"by": "one"}


@pytest.mark.parametrize(
    "name",
    ["downtime_events", "reject_ledger", "interruption_matches", "change_batches"],
)
def test_empty_table_preserves_schema(spark, tmp_path, name):
    store = Store(spark, str(tmp_path))
    for df in (store.read(name), store.draft().replace(name, store.read(name))):
        assert df.schema.toNullable() == SCHEMAS[name] and df.isEmpty()


def test_reject_ledger_round_trips_as_semicolon_delimited_csv(spark, tmp_path):
    texts = [
        'a; "b"',
        " padded ",
        "back\\slash\\",
        'ø\\"',
        "two\r\nlines\r",
        "#1",
        "source_file",
    ]
    rejects_df = spark.createDataFrame(
        zip(texts, texts), SCHEMAS["reject_ledger"]
    ).coalesce(1)
    assert_same_rows(
        Store(spark, str(tmp_path))
        .draft()
        .replace("reject_ledger", rejects_df)
        .collect(),
        zip(texts, texts),
    )
    assert (
        next(tmp_path.rglob("*.csv"))
        .read_bytes()
        .startswith(b'"source_file";"error"\n')
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_paths = [
            path.removeprefix("file://")
            for path in materialize_all([("t", spark.range(3))])["t"].inputFiles()
        ]
        assert all(
            os.path.exists(path)
            and get_checkpoint_root(spark).removeprefix("file:") in path
            for path in scoped_paths
        )
    assert not any(map(os.path.exists, scoped_paths))
    assert outer_df.count() == 3


def test_read_source_accepts_views_and_requires_all_columns(spark):
    spark.createDataFrame(
        [(7, "Leak", "extra")], ["FAIL_CODE_ID", "Name", "note"]
    ).createOrReplaceTempView("code_view")
    assert collect_sorted_rows(read_source(spark, "fail_codes", "code_view")) == [
        ("7", "Leak")
    ]
    with pytest.raises(ValueError, match="aircraft_id"):
        read_source(spark, "aircraft", "code_view")


def test_runtime_defaults_do_not_override_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "9999")
    assert (
        apply_runtime_defaults(session).conf.get("spark.sql.codegen.hugeMethodLimit")
        == "9999"
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_reading_tables_does_not_modify_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    make_table_reader(session, write_tables(tmp_path))("aircraft")
    Store(session, str(tmp_path / "store"), str(tmp_path)).read("aircraft")
    assert session.conf.getAll == original_conf


def test_exactly_one_concurrent_publisher_succeeds(spark, tmp_path):
    barrier = Barrier(6)

    def try_publish(writer_id):
        store = Store(spark, str(tmp_path))
        barrier.wait()
        try:
            store.publish(store.draft(), {"by": writer_id})
        except ConcurrentWriteError:
            return None
        return writer_id

    with ThreadPoolExecutor(6) as pool:
        for _ in range(40):
            (winner,) = filter(None, pool.map(try_publish, range(1, 7)))
            assert Store(spark, str(tmp_path)).marks == {"by": winner}


def test_apply_and_export_touch_only_relevant_month_partitions(spark, tmp_path, capsys):
    store = Store(spark, str(tmp_path))
    draft = store.draft()
    months = {"march": MARCH, "april": date(2023, 4, 1), "undated": None}
    events = [event(name, reference_month=month) for name, month in months.items()]
    draft.append("downtime_events", table(spark, "downtime_events", events))
    draft.append(
        "downtime_events", table(spark, "downtime_events", [event("also march")])
    )
    removal = {"removal_id": "1", "event_id": "april", "name": "P1"}
    draft.append("part_removals", table(spark, "part_removals", [removal]))
    store.publish(draft)

    def apply_and_list_rewritten_partitions(edit):
        old_folders = dict(store.folders)
        apply_sheet(store, table(spark, "review_rows", upload("edits", edit)))
        tables = [entity.table for entity in ENTITIES.values()]
        new_folders = (
            path
            for name in tables
            for path in store.folders.get(name, [])
            if path not in old_folders.get(name, [])
        )
        return [
            partition for path in new_folders for partition in list_partitions(path)
        ]

    assert apply_and_list_rewritten_partitions({"event_id": "march"}) == []
    assert apply_and_list_rewritten_partitions({"event_id": "march", "pcr": "1"}) == [
        "reference_month=2023-03-01"
    ]
    assert (
        len(apply_and_list_rewritten_partitions({"event_id": "undated", "pcr": "2"}))
        == 1
    )
    assert collect_sorted_rows(
        store.read("downtime_events"), "event_id", "reference_month", "pcr"
    ) == [
        ("also march", MARCH, None),
        ("april", date(2023, 4, 1), None),
        ("march", MARCH, "1"),
        ("undated", None, "2"),
    ]

    sheet_df = sheet_lines(store.read, date(2023, 4, 1), date(2023, 4, 30))
    sheet_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: .*write#.*isnotnull\(reference_month", plan)
        and "LeftSemi" in plan
    )
    assert collect_sorted_rows(sheet_df, "event_id", "removal__name") == [
        ("april", "P1")
    ]


def test_changed_link_rewrites_one_bucket_even_in_seed_table(spark, tmp_path):
    ids = [f"e{n}" for n in range(400)]
    seed_dir = write_tables(
        tmp_path / "seed",
        downtime_events=map(event, ids),
        fail_codes=[{"fail_code_id": name, "name": name} for name in "AB"],
        event_fail_codes=[
            {"link_id": str(name), "event_id": name, "fail_code_id": "A"}
            for name in [*ids, None]
        ],
    )
    store = Store(spark, str(tmp_path / "store"), seed_dir)
    expected = dict.fromkeys([*ids, None], "A")

    def relink_and_count_rewritten_rows(event_id):
        apply_sheet(
            store,
            table(
                spark,
                "review_rows",
                upload("edits", {"event_id": event_id, "fail_code__name": "B"}),
            ),
        )
        expected[event_id] = "B"
        assert_same_rows(
            collect_sorted_rows(
                store.read("event_fail_codes"), "event_id", "fail_code_id"
            ),
            expected.items(),
        )
        assert (
            len(list_partitions(latest_folder := store.folders["event_fail_codes"][-1]))
            == 1
        )
        return spark.read.parquet(latest_folder).count()

    assert relink_and_count_rewritten_rows("e7") < len(ids) / 8
    compact(store, buckets=3)
    assert [
        len(list_partitions(folder)) for folder in store.folders["event_fail_codes"]
    ] == [3]
    assert len(ids) / 4 < relink_and_count_rewritten_rows("e8") < len(ids) / 2


def test_emptying_and_repopulating_partition_preserves_old_versions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    initial_df = table(spark, "part_removals", [{"removal_id": "1", "event_id": "e"}])
    steps = (
        lambda draft: draft.append("part_removals", initial_df),
        lambda draft: draft.rewrite(
            "part_removals", initial_df, lambda df: df.limit(0)
        ),
        lambda draft: draft.append("part_removals", initial_df.replace("1", "2")),
    )
    for step in steps:
        step(draft := store.draft())
        store.publish(draft)
    rows_by_version = [
        collect_sorted_rows(
            Store(spark, str(tmp_path), version=n).read("part_removals"), "removal_id"
        )
        for n in (1, 2, 3)
    ]
    assert rows_by_version == [[("1",)], [], [("2",)]]
