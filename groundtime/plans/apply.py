"""The apply job: apply edited review sheets to produce the next version of the store.

All tables are published atomically, and new ids depend only on names and the store version, so retrying an
interrupted run produces the same store. Unchanged tables are not rewritten. For events, only the affected month
partitions are rewritten, and for their links and removals, only the affected buckets.
"""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
)

from groundtime.functions.numbers import total
from groundtime.operators.changes import (
    DELETED,
    INSERTED,
    KEPT,
    UPDATED,
    filter_by_parents,
)
from groundtime.operators.joins import lookup_join
from groundtime.operators.ordered import chunk_by_partition, add_row_index
from groundtime.operators.shaping import with_metadata
from groundtime.review.audit import compute_row_outcomes, filter_error_outcomes
from groundtime.review.edits import Edits
from groundtime.review.fields import (
    count_edits_by_column,
    mark_calculated_fields,
    get_writable_columns,
)
from groundtime.review.fold import get_changes_by_upload
from groundtime.review.merge import MergedEdits
from groundtime.review.replay import NetEdits
from groundtime.review.sheet import with_child_names
from groundtime.review.sync import ENTITIES, Delta, Sync, stored_id
from groundtime.review.uploads import load_workbook_uploads
from groundtime.runtime.scratch import (
    materialize,
    materialize_all,
    scratch_scope,
    run_concurrently,
)
from groundtime.schemas import SCHEMAS
from groundtime.sources.store import Draft, Markers, Store, create_temp_store
from groundtime.sources.tables import empty_table, get_file_format

# Maximum number of records that the downstream system accepts per request.
BATCH_SIZE = 5_000

# Re-saving a workbook changes this key, so it counts as a new upload.
_UPLOAD_KEY = ["source_file", "size_bytes", "uploaded_at"]


def _get_writable_fields(store: Store, review_rows: DataFrame) -> list[str]:
    return get_writable_columns(review_rows.columns, store.schema("downtime_events"))


def _build_sync(store: Store, review_rows: DataFrame) -> Sync:
    return Sync(
        Edits(review_rows, fields=_get_writable_fields(store, review_rows)),
        store.read,
        store.version + 1,
    )


def _append_row_outcomes(draft: Draft, review_rows: DataFrame) -> DataFrame:
    return draft.append(
        "review_outcomes",
        compute_row_outcomes(review_rows, draft.store.read("downtime_events")),
    )


def _write_records(draft: Draft, sync: Sync, delta: Delta) -> None:
    def write_entity(entity: str) -> None:
        table = ENTITIES[entity].table
        changed = delta.changed[entity]
        # A supplier that is only nested in a root code would be lost if that code changed.
        dependencies = ("supplier", "root_code") if entity == "supplier" else (entity,)
        if entity == "event" and "reference_month" in sync.fields:
            # An event that moves to another month must be removed from its current partition.
            changed = filter_by_parents(sync.stored(entity), changed, "event_id")
        if get_file_format(table).partition_by:
            draft.rewrite(table, changed, partial(delta.applied_to, entity))
        elif not all(
            delta.changed[dependency].isEmpty()
            for dependency in dependencies
            if dependency in delta.changed
        ):
            draft.replace(table, delta.applied_to(entity, sync.stored(entity)))

    write_tasks = [partial(write_entity, entity) for entity in delta.changed]
    run_concurrently(
        draft.store.spark,
        *write_tasks,
        lambda: draft.replace("review_changes", delta.listing()),
    )


def _publish(
    store: Store,
    sync: Sync,
    delta: Delta,
    audited: DataFrame | None,
    markers: Markers | None = None,
) -> None:
    draft = store.draft()
    audit_tasks = (
        [] if audited is None else [partial(_append_row_outcomes, draft, audited)]
    )
    run_concurrently(
        store.spark, partial(_write_records, draft, sync, delta), *audit_tasks
    )
    store.publish(draft, markers)


def set_calculated_fields(store: Store, calculated_fields: Collection[str]) -> None:
    """Mark exactly these event fields as calculated, so that no later upload writes them. No event is rewritten."""
    schema = mark_calculated_fields(store.schema("downtime_events"), calculated_fields)
    draft = store.draft()
    draft.replace(
        "event_fields", with_metadata(empty_table(store.spark, "event_fields"), schema)
    )
    store.publish(draft)


def apply_sheet(
    store: Store, review_rows: DataFrame, markers: Markers | None = None
) -> DataFrame:
    """Apply ``review_rows`` as one sheet, save each row's outcome, and return the records that changed."""
    with scratch_scope(store.spark):
        sync = _build_sync(store, review_rows)
        _publish(store, sync, sync.delta(), review_rows, markers)
    return store.read("review_changes")


def apply_event_fields(store: Store, review_rows: DataFrame) -> None:
    """Apply only a sheet's event fields, and save each row's outcome. Codes and removals are left unchanged."""
    with scratch_scope(store.spark):
        sync = _build_sync(store, review_rows)
        _publish(store, sync, sync.delta(["event"]), review_rows)


def apply_and_count_fields(store: Store, review_rows: DataFrame) -> DataFrame:
    """Run ``apply_event_fields``, and return each sheet column's role and its counts of edits made and written.

    Only ``event_id`` is required. The sheet may have any additional columns.
    """
    events_before = with_metadata(
        store.read("downtime_events"), store.schema("downtime_events")
    )
    apply_event_fields(store, review_rows)
    return count_edits_by_column(
        review_rows, events_before, store.read("downtime_events")
    )


def _build_receipts(
    files: DataFrame, outcomes: DataFrame, changes: DataFrame
) -> DataFrame:
    actions = (INSERTED, UPDATED, DELETED)
    failed_count = count_if(~col("success"))
    row_counts = outcomes.groupBy("source_file").agg(
        count("*").alias("data_rows"), failed_count.alias("failed_rows")
    )
    action_totals = (
        total(when(col("action") == action, col("records"))).alias(action)
        for action in actions
    )
    return (
        files.join(row_counts, "source_file", "left")
        .join(changes.groupBy("source_file").agg(*action_totals), "source_file", "left")
        .fillna(0, ["data_rows", "failed_rows", *actions])
        .withColumn("status", when(isnull("error"), "applied").otherwise("unreadable"))
    )


def apply_workbooks(store: Store, folder: str, workbooks: DataFrame) -> DataFrame:
    """Apply edited workbooks in upload order, and return a receipt for each.

    ``workbooks`` has each file's ``source_file`` (relative to ``folder``), ``size_bytes`` and ``uploaded_at``, as
    returned by ``list_workbooks``. A receipt counts the file's changes relative to the state after the preceding files,
    and ``upload_changes`` lists them per record. The number of Spark jobs does not depend on the number of files.

    A corrupt or incomplete file changes nothing, and its receipt has the status ``unreadable`` and the error. Files
    that already have a receipt are skipped until they are saved again, so the same inbox can be processed
    incrementally. Workbooks are never modified or moved.
    """
    spark, draft = store.spark, store.draft()
    with scratch_scope(spark):
        processed = store.read("upload_receipts").select(_UPLOAD_KEY)
        new_files = materialize(
            lookup_join(
                workbooks.select(_UPLOAD_KEY),
                processed,
                _UPLOAD_KEY,
                "left_anti",
                nulls_match=True,
            )
        )
        if new_files.isEmpty():
            return empty_table(spark, "upload_receipts")
        uploads = load_workbook_uploads(folder, new_files)
        review_rows = materialize(uploads.rows)
        edits = NetEdits(review_rows, _get_writable_fields(store, review_rows))
        sync = Sync(edits, store.read, draft.version)
        # Precompute the inputs shared by the net delta and the per-upload changes.
        outcomes, *_ = run_concurrently(
            spark,
            partial(_append_row_outcomes, draft, review_rows),
            lambda: edits.single_patches,
            lambda: (edits.mentions, sync.reviewed_events),
        )
        changes, _ = run_concurrently(
            spark,
            lambda: draft.append("upload_changes", get_changes_by_upload(edits, sync)),
            lambda: _write_records(draft, sync, sync.delta()),
        )
        receipts = _build_receipts(uploads.files, outcomes, changes).withColumn(
            "version", lit(draft.version)
        )
        receipts = draft.append("upload_receipts", receipts)
    store.publish(draft)
    return receipts


def apply_entities(
    store: Store, review_rows: DataFrame, entities: Sequence[str]
) -> dict[str, DataFrame]:
    """Apply a sheet to a subset of ``ENTITIES``, and return all their records, each with its action.

    A link must be applied together with its code, and a root code together with its supplier.
    """
    sync = _build_sync(store, review_rows)
    outcomes = materialize_all((entity, sync.outcome(entity)) for entity in entities)
    delta = Delta(
        {entity: df.filter(col("action") != KEPT) for entity, df in outcomes.items()}
    )
    _publish(store, sync, delta, audited=None)
    return outcomes


def replay_uploads(store: Store, review_rows: DataFrame) -> DataFrame:
    """Apply each file as a separate upload, oldest first, and return the referenced events and their uploads."""
    edits = NetEdits(review_rows, _get_writable_fields(store, review_rows))
    sync = Sync(edits, store.read, store.version + 1)
    _publish(store, sync, sync.delta(), review_rows)
    return edits.event_ids


def compute_merged_edits(
    store: Store, review_rows: DataFrame, exported: Store
) -> MergedEdits:
    """Compute the uploads' edits relative to the store version they were ``exported`` from. Nothing is written."""
    if not exported.has("downtime_events"):
        raise ValueError(
            "The exported version has no events. Version 0 needs the folder that the store started from."
        )
    merge_base = store if exported.folders == store.folders else exported
    return MergedEdits(
        review_rows,
        merge_base.read,
        store.read,
        _get_writable_fields(store, review_rows),
    )


def merge_uploads(store: Store, review_rows: DataFrame, exported: Store) -> DataFrame:
    """Three-way merge the uploads into the store, applying only the edits from ``compute_merged_edits``.

    Uploads revert neither each other nor changes stored since their export, and merging again changes no further
    records. Returns an outcome per edited cell, which is also appended to ``merge_outcomes``.
    """
    draft = store.draft()
    with scratch_scope(store.spark):
        edits = compute_merged_edits(store, review_rows, exported)
        sync = Sync(edits, store.read, draft.version)
        # Links and removals with a null name never appear in a sheet, so an analyst cannot have deleted them.
        is_intentional = (col("action") != DELETED) | isnotnull("name")
        delta = Delta(
            {
                entity: df.filter(is_intentional)
                for entity, df in sync.delta().changed.items()
            }
        )
        outcomes, *_ = run_concurrently(
            store.spark,
            partial(
                draft.append,
                "merge_outcomes",
                edits.outcomes.withColumn("version", lit(draft.version)),
            ),
            partial(_write_records, draft, sync, delta),
            partial(_append_row_outcomes, draft, review_rows),
        )
    store.publish(draft)
    return outcomes


def audit_upload(store: Store, review_rows: DataFrame) -> DataFrame:
    """Save and return the outcome that each row would have, without applying any edits."""
    draft = store.draft()
    outcomes = _append_row_outcomes(draft, review_rows)
    store.publish(draft)
    return outcomes


def write_change_batches(
    store: Store, review_rows: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write a sheet's changes as JSON Lines for a downstream system, partitioned by entity, action and batch.

    Only the last batch of each entity and action can be partial. Each run overwrites the previous batches.
    """
    if batch_size < 1:
        raise ValueError("A batch must hold at least one record.")
    draft = store.draft()
    with scratch_scope(store.spark):
        records = chunk_by_partition(
            _build_sync(store, review_rows)
            .delta()
            .records(_get_writable_fields(store, review_rows))
        )
        indexed = add_row_index(records, ["entity", "action"], ["record"], "position")
        batches = draft.replace(
            "change_batches",
            indexed.withColumn("batch", floor(col("position") / batch_size)),
        )
    store.publish(draft)
    return batches


def apply_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all uploaded rows as one sheet, and return the records inserted, updated and deleted."""
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    return apply_sheet(store, uploads)


def sync_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the events from the uploads, and return the updated event table."""
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    apply_event_fields(store, uploads)
    return store.read("downtime_events")


def sync_fail_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the fail-code links to match the uploads, and return every existing and new link with its action."""
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    links = apply_entities(store, uploads, ["fail_code", "fail_link"])["fail_link"]
    return links.select(
        stored_id("fail_link").alias("link_id"),
        "event_id",
        "name",
        col("stored_code_id").alias("fail_code_id"),
        "action",
    )


def sync_root_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the root-code links to match the uploads, and return every link with its code's updated values."""
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    outcomes = apply_entities(store, uploads, ["supplier", "root_code", "root_link"])
    codes = outcomes["root_code"].select("root_code_id", "ata_chapter", "supplier_name")
    return lookup_join(
        outcomes["root_link"], codes, ["root_code_id"], spread_nulls_by=["link_id"]
    ).select(
        stored_id("root_link").alias("link_id"),
        "event_id",
        "name",
        col("stored_code_id").alias("root_code_id"),
        "ata_chapter",
        "supplier_name",
        "action",
    )


def sync_part_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the part removals to match the uploads, and return every existing and new removal with its action."""
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    removals = apply_entities(store, uploads, ["removal"])["removal"]
    return removals.withColumn("removal_id", stored_id("removal")).select(
        *SCHEMAS["part_removals"].names, "action"
    )


def upsert_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fail codes, suppliers and root codes by name, and return every record with its action."""
    entities = ["fail_code", "supplier", "root_code"]
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    outcomes = apply_entities(store, uploads, entities)
    dfs = (
        outcomes[name].withColumns({"entity": lit(name), "stored_id": stored_id(name)})
        for name in entities
    )
    codes = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return codes.select(
        "entity", "name", "stored_id", "ata_chapter", "supplier_name", "action"
    )


def outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an outcome for every uploaded row, and return the rows with errors."""
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    return filter_error_outcomes(audit_upload(store, uploads))


def batched_change_sink(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write the uploads' changes as JSON Lines batches, and return batch statistics per entity and action."""
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    batches = write_change_batches(store, uploads, batch_size)
    return (
        batches.groupBy("entity", "action", "batch")
        .count()
        .groupBy("entity", "action")
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("batches"),
            F.max("count").alias("largest_batch"),
        )
    )


def replay_review_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uploads in order, and return each reviewed event's final status, codes and removals."""
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    event_ids = replay_uploads(store, uploads)
    events = event_ids.join(
        store.read("downtime_events").select("event_id", "chargeable", "issue_status"),
        "event_id",
    )
    enriched = with_child_names(events, store.read)
    return enriched.select(
        *events.columns,
        "fail_codes",
        "root_codes",
        col("removed_numbers").alias("removals"),
    )


def upload_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records each upload would insert, update or delete if applied in order. The store is not modified."""
    edits = NetEdits(
        spark.read.schema(SCHEMAS["review_rows"]).parquet(
            f"{data_dir}/review_rows.parquet"
        )
    )
    return get_changes_by_upload(
        edits, Sync(edits, create_temp_store(spark, data_dir).read, version=1)
    )


def merge_review_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads as edits of the same export of the store, and return the outcome of each edited cell."""
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    return merge_uploads(store, uploads, exported=store).drop("version")
