"""Compute the changes each upload makes to the store when uploads are applied sequentially.

A record's history depends only on earlier rows for the same record, so there is no need to loop over uploads.
Rows are ordered per record, and each is compared with the latest preceding values. Skewed keys, such as a root
code that appears in many uploads, are split into chunks across multiple tasks.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from groundtime.functions.records import labels_where
from groundtime.functions.text import plain_text
from groundtime.operators.changes import DELETED, INSERTED, UPDATED, filter_by_parents
from groundtime.operators.joins import lookup_join
from groundtime.operators.ordered import chunk_by_range, add_preceding_non_null
from groundtime.operators.shaping import conform_to_schema, union_tables
from groundtime.review.replay import (
    CHILD_KEY,
    REMOVAL_FIELDS,
    ROOT_CODE_FIELDS,
    UPLOAD_ORDER,
    NetEdits,
)
from groundtime.review.sync import Sync
from groundtime.runtime.scratch import materialize, run_concurrently
from groundtime.schemas import RICH_TEXT_FIELDS, SCHEMAS, WRITABLE_FIELDS

# Fields that an upload can update in a code or removal. Fields that do not apply to an entity are null.
_VALUE_FIELDS = [*REMOVAL_FIELDS, *ROOT_CODE_FIELDS]
# Identifies one lifecycle of a record, from the upload that inserts it to the last upload before its deletion.
_LIFECYCLE_KEY = [*CHILD_KEY, "absences"]


def build_patch_history(
    events: DataFrame, patches: DataFrame, fields: Sequence[str] = WRITABLE_FIELDS
) -> DataFrame:
    """Return each event's initial state and its state after each patch, with ``changed_fields`` sorted ascending.

    Patches are ordered by ``uploaded_at``, then ``source_file``; both are null in an event's initial row. Patches
    for unknown events are ignored, and extra columns in ``events`` are passed through. Rows are chunked by event.
    """
    value_columns = [name for name in events.columns if name != "event_id"]
    matched_patches = filter_by_parents(
        patches.select("event_id", *UPLOAD_ORDER, *fields), events, "event_id"
    )
    history = chunk_by_range(
        matched_patches.unionByName(events, allowMissingColumns=True),
        ["event_id"],
        UPLOAD_ORDER,
    )
    is_patch = isnotnull("source_file")
    previous = col("_before")

    # Rich text re-uploaded as its plain text is not an edit. Comparing with the previous text is enough: whether
    # or not that was an edit itself, it has the same plain text as the event's current value.
    if rich_text_fields := [name for name in fields if name in RICH_TEXT_FIELDS]:
        text_edits = {
            name: when(~is_patch | (col(name) != plain_text(previous[name])), col(name))
            for name in rich_text_fields
        }
        with_previous_text = add_preceding_non_null(
            history, ["event_id"], UPLOAD_ORDER, rich_text_fields, "_before"
        )
        history = materialize(
            with_previous_text.withColumns(text_edits).drop("_before")
        )

    changed_fields = labels_where(
        {
            name: is_patch & _changes_value(col(name), previous[name])
            for name in sorted(fields)
        }
    )
    forward_filled = {name: coalesce(name, previous[name]) for name in value_columns}
    with_previous = add_preceding_non_null(
        history, ["event_id"], UPLOAD_ORDER, ["source_file", *value_columns], "_before"
    )
    return with_previous.withColumns(
        {**forward_filled, "changed_fields": changed_fields}
    ).drop("_before")


def _changes_value(new_value: Column, current_value: Column) -> Column:
    """Check whether writing ``new_value`` would change ``current_value``. Null never overwrites a value."""
    return new_value.isNotNull() & ~equal_null(new_value, current_value)


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _listed(
    df: DataFrame, action: Column | str, record_count: Column | int
) -> DataFrame:
    return conform_to_schema(
        df.withColumns({"action": lit(action), "records": lit(record_count)}),
        SCHEMAS["upload_changes"],
    )


def _get_event_changes(edits: NetEdits, sync: Sync) -> DataFrame:
    events = filter_by_parents(
        sync.stored("event").select("event_id", *edits.fields),
        sync.reviewed_events,
        "event_id",
    )
    changes = build_patch_history(events, edits.single_patches, edits.fields).filter(
        size("changed_fields") > 0
    )
    return _listed(
        changes.select("event_id", *UPLOAD_ORDER, lit("event").alias("entity")),
        UPDATED,
        1,
    )


def _get_stored_records(sync: Sync) -> DataFrame:
    """Union all stored codes and suppliers with the reviewed events' links and removals, in a common schema."""
    children = {
        "fail_link": sync.named_links("fail_link", "fail_code"),
        "root_link": sync.named_links("root_link", "root_code"),
        "removal": sync.stored("removal"),
    }
    records = {
        **{
            entity: filter_by_parents(df, sync.reviewed_events, "event_id")
            for entity, df in children.items()
        },
        "fail_code": sync.stored("fail_code"),
        "supplier": sync.stored("supplier"),
        "root_code": sync.stored("root_code").withColumn(
            "supplier_name", col("supplier.name")
        ),
    }
    return materialize(
        union_tables(records, "entity").select(*CHILD_KEY, *_VALUE_FIELDS)
    )


def _get_uploaded_records(edits: NetEdits, sync: Sync) -> DataFrame:
    """Union and chunk all uploaded codes, suppliers, links and removals. Codes are never deleted, so have 0 absences."""
    codes = {
        "fail_code": edits.each.fail_codes,
        "supplier": edits.each.suppliers,
        "root_code": edits.each.root_codes,
    }
    children = filter_by_parents(edits.mentions, sync.reviewed_events, "event_id")
    records = children.unionByName(
        union_tables(codes, "entity").withColumn("absences", lit(0)),
        allowMissingColumns=True,
    )
    return chunk_by_range(records, _LIFECYCLE_KEY, UPLOAD_ORDER)


def _get_record_changes(edits: NetEdits, sync: Sync) -> DataFrame:
    spark = edits.mentions.sparkSession
    stored, uploaded = run_concurrently(
        spark,
        partial(_get_stored_records, sync),
        partial(_get_uploaded_records, edits, sync),
    )
    # The store may contain duplicates of a record. The same edits apply to all of them until an upload omits it.
    stored_counts = stored.groupBy(
        *CHILD_KEY, lit(0).cast("long").alias("absences")
    ).agg(count("*").alias("twins"))

    previous = col("_before")
    is_stored = isnotnull("twins")
    history = add_preceding_non_null(
        uploaded,
        _LIFECYCLE_KEY,
        UPLOAD_ORDER,
        ["source_file", *_VALUE_FIELDS],
        "_before",
    )
    is_update = _any_of(
        _changes_value(col(name), previous[name])
        & (previous[name].isNotNull() | ~is_stored)
        for name in _VALUE_FIELDS
    )
    action = when(previous["source_file"].isNull() & ~is_stored, INSERTED).when(
        is_update, UPDATED
    )
    history = materialize(
        lookup_join(
            history, stored_counts, _LIFECYCLE_KEY, nulls_match=True
        ).withColumn("action", action)
    )
    known_upserts = _listed(
        history.filter(isnotnull("action")), col("action"), coalesce("twins", lit(1))
    )

    # Stored duplicates may differ, but only each field's first write is compared with them: a few rows per record.
    first_writes = {
        name: when(previous[name].isNull(), col(name)) for name in _VALUE_FIELDS
    }
    update_candidates = history.filter(
        is_stored
        & isnull("action")
        & _any_of(value.isNotNull() for value in first_writes.values())
    )
    stored_values = stored.select(*CHILD_KEY, struct(*_VALUE_FIELDS).alias("_held"))
    updated = (
        lookup_join(
            stored_values, update_candidates, CHILD_KEY, "inner", nulls_match=True
        )
        .filter(
            _any_of(
                _changes_value(value, col("_held")[name])
                for name, value in first_writes.items()
            )
        )
        .groupBy(*CHILD_KEY, *UPLOAD_ORDER)
        .count()
    )

    # A child record is deleted by the event's next upload after its last occurrence. Stored records get ``turn`` -1.
    occurrences = uploaded.select(*_LIFECYCLE_KEY, "turn").unionByName(
        stored_counts.withColumn("turn", lit(-1)), allowMissingColumns=True
    )
    lifecycle_ends = occurrences.groupBy(_LIFECYCLE_KEY).agg(
        (F.max("turn") + 1).alias("turn"), F.max("twins").alias("twins")
    )
    deleted = lookup_join(lifecycle_ends, edits.turns, ["event_id", "turn"], "inner")
    return known_upserts.union(_listed(updated, UPDATED, col("count"))).union(
        _listed(deleted, DELETED, coalesce("twins", lit(1)))
    )


def get_changes_by_upload(edits: NetEdits, sync: Sync) -> DataFrame:
    """Build ``upload_changes``: each upload's inserts, updates and deletes when uploads are applied sequentially.

    ``records`` counts the affected rows, and can exceed 1 if the store has duplicate links, removals or root codes.
    """
    spark = edits.mentions.sparkSession
    event_changes, record_changes = run_concurrently(
        spark,
        partial(_get_event_changes, edits, sync),
        partial(_get_record_changes, edits, sync),
    )
    return event_changes.union(record_changes)
