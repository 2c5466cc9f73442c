"""Tests for rolling back a run of applied uploads."""

from itertools import product

import pytest

from groundtime.cli import EXIT_CODE_REJECTS, main
from groundtime.plans.apply import replay_uploads
from groundtime.plans.undo import _plan_reversals, _join_current_state, undo_run
from groundtime.sources.store import Store
from groundtime.sources.tables import make_table_reader
from tests.builders import event, table, upload, write_tables
from tests.compare import collect_sorted_rows


def test_undo_latest_run_restores_all_records(spark, odd_dir, tmp_path):
    read_seed = make_table_reader(spark, odd_dir)
    store = Store(spark, str(tmp_path), odd_dir)
    replay_uploads(store, read_seed("review_rows"))
    store = Store(spark, str(tmp_path))
    outcomes = collect_sorted_rows(undo_run(store, 1, odd_dir), "action", "status")
    assert set(outcomes) == {
        (action, "undone") for action in ("inserted", "updated", "deleted")
    }
    for name in (
        "downtime_events",
        "event_fail_codes",
        "event_root_codes",
        "part_removals",
    ):
        assert collect_sorted_rows(store.read(name)) == collect_sorted_rows(
            read_seed(name)
        )
    assert read_seed("root_codes").exceptAll(store.read("root_codes")).isEmpty()
    for version in (0, 1, 2, 3):
        with pytest.raises(ValueError):
            undo_run(store, version)


def test_undo_preserves_later_edits_and_is_idempotent(spark, tmp_path):
    def make_removal(number):
        return {
            "removal_id": f"r{number}",
            "event_id": f"e{number}",
            "name": "P1",
            "pool": False,
            "rspl": False,
        }

    seed_dir = write_tables(
        tmp_path,
        downtime_events=[event(f"e{number}", header="Pump") for number in (1, 2, 3)],
        fail_codes=[{"fail_code_id": "a", "name": "A"}],
        event_fail_codes=[
            {"link_id": f"l{n}", "event_id": f"e{n}", "fail_code_id": "a"}
            for n in (1, 2)
        ],
        part_removals=[make_removal(1), make_removal(3)],
    )
    bad_upload = upload(
        "wrong",
        {"event_id": "e1", "header": "Valve", "jira": "J-1"},
        {"event_id": "e2", "header": "Valve", "jira": "J-2", "removal__name": "P2"},
        {
            "event_id": "e3",
            "removal__name": "P1",
            "removal__sn_off": "S1",
            "fail_code__name": "A",
        },
    )
    later_upload = upload(
        "later",
        {
            "event_id": "e2",
            "header": "Seal",
            "fail_code__name": "A",
            "removal__name": "P2",
            "removal__sn_off": "S2",
        },
        {"event_id": "e3"},
    )
    store = Store(spark, str(tmp_path / "store"), seed_dir)
    for rows in (bad_upload, later_upload):
        replay_uploads(store, table(spark, "review_rows", rows))

    outcomes_df = undo_run(store, 1, seed_dir).select(
        "entity", "event_id", "action", "status", "restored_fields", "held_fields"
    )
    assert sorted(outcomes_df.collect()) == [
        ("event", "e1", "updated", "undone", ["header", "jira"], []),
        ("event", "e2", "updated", "partly_undone", ["jira"], ["header"]),
        ("fail_link", "e1", "deleted", "undone", [], []),
        ("fail_link", "e2", "deleted", "overtaken", [], []),
        ("fail_link", "e3", "inserted", "already_undone", [], []),
        ("removal", "e1", "deleted", "undone", [], []),
        ("removal", "e2", "inserted", "overtaken", [], []),
        ("removal", "e3", "updated", "overtaken", [], []),
    ]
    events = collect_sorted_rows(
        store.read("downtime_events"), "event_id", "header", "jira"
    )
    assert events == [("e1", "Pump", None), ("e2", "Seal", None), ("e3", "Pump", None)]
    assert collect_sorted_rows(
        store.read("event_fail_codes"), "event_id", "fail_code_id"
    ) == [("e1", "a"), ("e2", "a")]
    removals = collect_sorted_rows(
        store.read("part_removals"), "event_id", "name", "sn_off"
    )
    assert removals == [("e1", "P1", None), ("e2", "P2", "S2")]

    assert (
        main(["undo", "--store", store.root, "--seed", seed_dir, "1"])
        == EXIT_CODE_REJECTS
    )
    reopened_store = Store(spark, store.root)
    assert [
        name
        for name, folders in reopened_store.folders.items()
        if folders != store.folders[name]
    ] == ["undo_outcomes"]


def test_reversals_match_three_way_merge_for_all_two_field_states(spark):
    def build_state_expr(alias, offset):
        return f"struct(id DIV {3 ** (offset + 1)} % 3 AS a, id DIV {3**offset} % 3 AS b) AS {alias}"

    columns = [
        "id AS record_id",
        build_state_expr("old", 4),
        build_state_expr("new", 2),
        build_state_expr("now", 0),
        "false AS entered_again",
    ]
    changes_df = spark.range(3**6).selectExpr(*columns)
    statuses = {
        (1, 0): "undone",
        (1, 1): "partly_undone",
        (0, 1): "overtaken",
        (0, 0): "already_undone",
    }
    states = product(product(range(3), repeat=2), repeat=3)
    for row, versions in zip(
        sorted(_plan_reversals(changes_df, ["a", "b"]).collect()), states, strict=True
    ):
        fields = list(zip(*versions))
        has_restorable_field = any(
            old != new == current for old, new, current in fields
        )
        assert (
            row.status
            == statuses[
                has_restorable_field, any(len(set(values)) == 3 for values in fields)
            ]
        )
        assert list(row.record) == [
            old if current == new else current for old, new, current in fields
        ]


def test_deleted_removal_is_restored_unless_reinserted(spark):
    def build_removal_expr(number, event_id, serial="S1"):
        return f"named_struct('removal_id', 'r{number}', 'event_id', '{event_id}', 'name', 'P1', 'sn_off', '{serial}')"

    deleted = [
        f"('r{number}', {build_removal_expr(number, f'e{number}')}, NULL)"
        for number in (1, 2, 3)
    ]
    inserted = [
        f"('r{number}', NULL, {build_removal_expr(number, f'e{number - 1}')})"
        for number in (4, 5, 6)
    ]
    changes_df = spark.sql(
        f"VALUES {', '.join(deleted + inserted)} AS changes(record_id, old, new)"
    )
    current_df = spark.sql(
        f"SELECT inline(array({build_removal_expr(9, 'e2')}, {build_removal_expr(4, 'e3')}, {build_removal_expr(5, 'e4', 'S2')}))"
    )
    reversals_df = _plan_reversals(
        _join_current_state(changes_df, current_df, "removal"), current_df.columns
    )
    assert collect_sorted_rows(reversals_df, "record_id", "status", "reversal") == [
        ("r1", "undone", "inserted"),
        ("r2", "overtaken", None),
        ("r3", "undone", "inserted"),
        ("r4", "undone", "deleted"),
        ("r5", "overtaken", None),
        ("r6", "already_undone", None),
    ]
