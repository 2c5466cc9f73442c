"""The undo job: revert one run of applied uploads while preserving all later edits.

A workbook saved with missing rows deletes links and removals, and an upload cannot reset a field to null. Rolling
the store back to an older version would lose all later work. Instead, the job diffs the versions before and after
the run, and reverts each change only where the store still holds the value that the run wrote.

Only the partitions (months and buckets) that the run rewrote are compared, and only those with reversals are rewritten.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    equal_null,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from groundtime.operators.changes import DELETED, INSERTED, UPDATED, filter_by_parents
from groundtime.operators.joins import flag_members, disable_broadcast
from groundtime.review.sync import ENTITIES, Delta
from groundtime.runtime.scratch import materialize, scratch_scope, run_concurrently
from groundtime.sources.store import Draft, Store
from groundtime.sources.tables import get_file_format

UNDONE = "undone"
PARTLY_UNDONE = "partly_undone"
ALREADY_UNDONE = "already_undone"
OVERTAKEN = "overtaken"

# Natural keys that identify an event's child records regardless of their surrogate IDs.
_CHILD_KEYS = {
    "fail_link": ["event_id", "fail_code_id"],
    "root_link": ["event_id", "root_code_id"],
    "removal": ["event_id", "name"],
}
# Fail codes and suppliers are insert-only, and new codes are kept because later links may reference them.
_REVERSIBLE_ENTITIES = ("event", "root_code", *_CHILD_KEYS)


def _pack_records(records: DataFrame, entity: str, alias: str) -> DataFrame:
    return records.select(
        col(ENTITIES[entity].id_column).alias("record_id"),
        struct(*records.columns).alias(alias),
    )


def _diff_versions(before: Store, after: Store, entity: str) -> DataFrame:
    """Return the ``old`` and ``new`` state (null if absent) of each record changed between consecutive versions."""
    table, partitions = ENTITIES[entity].table, None
    if get_file_format(table).partition_by:
        partitions = [
            partition
            for partition, _ in after.rewritten.get(table, {}).items()
            - before.rewritten.get(table, {}).items()
        ]
    old = _pack_records(before.read(table, partitions), entity, "old")
    new = _pack_records(after.read(table, partitions), entity, "new")
    joined = old.join(
        disable_broadcast(new),
        "record_id",
        "full" if entity in _CHILD_KEYS else "inner",
    )
    return joined.filter(~equal_null("old", "new"))


def _join_current_state(
    changes: DataFrame, stored_records: DataFrame, entity: str
) -> DataFrame:
    """Add each changed record's current state as ``now``, and flag re-inserted child records in ``entered_again``."""
    if entity not in _CHILD_KEYS:
        changed_ids = changes.select(col("record_id").alias(ENTITIES[entity].id_column))
        current_records = _pack_records(
            filter_by_parents(stored_records, changed_ids, ENTITIES[entity].id_column),
            entity,
            "now",
        )
        return changes.join(
            disable_broadcast(current_records), "record_id", "left"
        ).withColumn("entered_again", lit(False))

    keys = _CHILD_KEYS[entity]
    changes = changes.withColumns(
        {key: coalesce(f"old.{key}", f"new.{key}") for key in keys}
    )
    child_records = filter_by_parents(
        stored_records, changes.select("event_id").distinct(), "event_id"
    )
    current_records = disable_broadcast(
        materialize(_pack_records(child_records, entity, "now"))
    )
    # A replacement child inserted by this run is about to be deleted, so it does not block restoring the original.
    retained_records = current_records.join(
        changes.select("record_id", "old", "new"), "record_id", "left"
    ).filter(isnotnull("old") | ~equal_null("now", "new"))
    retained_keys = retained_records.select(*(f"now.{key}" for key in keys))
    joined = changes.join(current_records, "record_id", "left")
    return flag_members(
        joined,
        disable_broadcast(retained_keys),
        keys,
        "entered_again",
        spread_nulls_by=["record_id"],
    )


def _plan_reversals(changes: DataFrame, fields: list[str]) -> DataFrame:
    """Determine each change's ``status``, its ``reversal`` action if any, and the ``record`` to insert or update."""
    old = col("old")
    new = col("new")
    current = col("now")

    def list_matching_fields(conditions: dict[str, Column]) -> Column:
        names = array_compact(
            array(*(when(condition, name) for name, condition in conditions.items()))
        )
        return when(
            old.isNotNull() & new.isNotNull() & current.isNotNull(), names
        ).otherwise(array())

    changed_by_run = {name: ~old[name].eqNullSafe(new[name]) for name in fields}
    restorable = {
        name: changed_by_run[name] & current[name].eqNullSafe(new[name])
        for name in fields
    }
    conflicting = {
        name: changed_by_run[name]
        & ~restorable[name]
        & ~current[name].eqNullSafe(old[name])
        for name in fields
    }
    merged_record = struct(
        *(
            when(restorable[name], old[name]).otherwise(current[name]).alias(name)
            for name in fields
        )
    )

    has_restored_fields = size("restored_fields") > 0
    has_conflicts = size("held_fields") > 0
    status = (
        when(old.eqNullSafe(current), ALREADY_UNDONE)
        .when(old.isNull(), when(current == new, UNDONE).otherwise(OVERTAKEN))
        .when(
            new.isNull(),
            when(current.isNull() & ~col("entered_again"), UNDONE).otherwise(OVERTAKEN),
        )
        .when(has_restored_fields, when(has_conflicts, PARTLY_UNDONE).otherwise(UNDONE))
        .when(has_conflicts | current.isNull(), OVERTAKEN)
        .otherwise(ALREADY_UNDONE)
    )
    event_id = (
        coalesce(old, new)["event_id"]
        if "event_id" in fields
        else lit(None).cast("string")
    )
    inverse_action = (
        when(old.isNull(), DELETED).when(new.isNull(), INSERTED).otherwise(UPDATED)
    )
    return (
        changes.withColumns(
            {
                "restored_fields": list_matching_fields(restorable),
                "held_fields": list_matching_fields(conflicting),
            }
        )
        .withColumn("status", status)
        .select(
            "record_id",
            event_id.alias("event_id"),
            when(old.isNull(), INSERTED)
            .when(new.isNull(), DELETED)
            .otherwise(UPDATED)
            .alias("action"),
            "status",
            "restored_fields",
            "held_fields",
            when(col("status").isin(UNDONE, PARTLY_UNDONE), inverse_action).alias(
                "reversal"
            ),
            when(old.isNull(), new)
            .when(new.isNull(), old)
            .otherwise(merged_record)
            .alias("record"),
        )
    )


def _plan_reversals_by_entity(
    store: Store, version: int, seed: str | None
) -> dict[str, DataFrame]:
    if not 0 < version <= store.version:
        raise ValueError(f"The store has no run with version {version}.")
    before, after = (
        Store(store.spark, store.root, seed, as_of_version)
        for as_of_version in (version - 1, version)
    )
    if not before.folders:
        raise ValueError(
            "Undoing the first run needs the seed folder that the store started from."
        )
    if after.folders.get("review_changes") == before.folders.get("review_changes"):
        raise ValueError(f"Version {version} did not come from applying uploads.")

    def plan_entity(entity: str) -> DataFrame:
        stored_records = store.read(ENTITIES[entity].table)
        changes = materialize(_diff_versions(before, after, entity))
        return materialize(
            _plan_reversals(
                _join_current_state(changes, stored_records, entity),
                stored_records.columns,
            )
        )

    return dict(
        zip(
            _REVERSIBLE_ENTITIES,
            run_concurrently(
                store.spark,
                *(partial(plan_entity, entity) for entity in _REVERSIBLE_ENTITIES),
            ),
        )
    )


def _build_undo_outcomes(
    reversal_plans: dict[str, DataFrame], version: int
) -> DataFrame:
    entity_outcomes = (
        df.drop("reversal", "record").select(lit(entity).alias("entity"), "*")
        for entity, df in reversal_plans.items()
    )
    return reduce(DataFrame.unionByName, entity_outcomes).withColumn(
        "undone_version", lit(version).cast("long")
    )


def _write_reversals(draft: Draft, entity: str, decided: DataFrame) -> None:
    table = ENTITIES[entity].table
    reversals = decided.filter(isnotnull("reversal")).select(
        "record.*", col("reversal").alias("action")
    )
    stored_records = draft.store.read(table)
    apply_reversals = partial(Delta({entity: reversals}).applied_to, entity)
    if get_file_format(table).partition_by:
        # An event that reverts to another month must be removed from its current partition.
        draft.rewrite(
            table,
            (
                filter_by_parents(stored_records, reversals, "event_id")
                if entity == "event"
                else reversals
            ),
            apply_reversals,
        )
    elif not reversals.isEmpty():
        draft.replace(table, apply_reversals(stored_records))


def preview_undo(store: Store, version: int, seed: str | None = None) -> DataFrame:
    """Return the outcomes of ``undo_run`` as a dry run, without modifying the store."""
    return _build_undo_outcomes(
        _plan_reversals_by_entity(store, version, seed), version
    )


def undo_run(store: Store, version: int, seed: str | None = None) -> DataFrame:
    """Revert the uploads that created ``version`` (shown in their receipts) and return one outcome per changed record.

    ``action`` is the run's original change. ``status`` is ``undone``; ``overtaken`` if the record was later edited,
    deleted or re-inserted; ``partly_undone`` if only its ``held_fields`` conflict; or ``already_undone``, which makes
    the undo idempotent. A later upload of the same value is undetectable and does not stop it from being reverted.
    New codes, suppliers, receipts and event history are kept. The outcomes are also appended to ``undo_outcomes``.

    Version 1 is compared with the ``seed`` that the store was initialised from; later versions need no seed.
    """
    draft = store.draft()
    with scratch_scope(store.spark):
        reversal_plans = _plan_reversals_by_entity(store, version, seed)
        outcomes, *_ = run_concurrently(
            store.spark,
            partial(
                draft.append,
                "undo_outcomes",
                _build_undo_outcomes(reversal_plans, version),
            ),
            *(
                partial(_write_reversals, draft, entity, plan)
                for entity, plan in reversal_plans.items()
            ),
        )
    store.publish(draft)
    return outcomes
