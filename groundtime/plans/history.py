"""The history job: keep every event version with its validity interval (SCD Type 2), to reproduce past figures.

An event's version 0 is a snapshot of its stored values when it is first added to the history, so record an upload
here before applying it to the store. All patches are retained, because a late-arriving upload changes the effect
of subsequent ones. Recording uploads is therefore idempotent and order-independent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from groundtime.functions.numbers import null_if_negative, total
from groundtime.functions.timing import month_start
from groundtime.operators.changes import (
    filter_by_parents,
    replace_by_key,
    delete_by_key,
)
from groundtime.operators.joins import lookup_join
from groundtime.operators.ordered import keep_first, add_row_index
from groundtime.operators.shaping import conform_to_schema
from groundtime.review.fold import build_patch_history
from groundtime.review.replay import UPLOAD_ORDER
from groundtime.review.sheet import cast_sheet_columns
from groundtime.runtime.scratch import materialize, scratch_scope, run_concurrently
from groundtime.schemas import SCHEMAS, WRITABLE_FIELDS
from groundtime.sources.store import Markers, Store, create_temp_store

_PATCH_KEY = ["event_id", "source_file"]
_BASELINE_COLUMNS = ["event_id", *WRITABLE_FIELDS, "reference_month"]


def build_event_versions(events: DataFrame, patches: DataFrame) -> DataFrame:
    """Build version 0 of each event, plus one version per patch that changes a value, with validity intervals.

    ``valid_from`` is null in version 0. ``valid_to`` is exclusive, and null in the latest version.
    """
    states = build_patch_history(events, patches).filter(
        isnull("source_file") | (size("changed_fields") > 0)
    )
    numbered = add_row_index(materialize(states), ["event_id"], UPLOAD_ORDER, "version")
    end_times = numbered.select(
        "event_id",
        (col("version") - 1).alias("version"),
        col("uploaded_at").alias("valid_to"),
    )
    versions = numbered.join(end_times, ["event_id", "version"], "left")
    return conform_to_schema(
        versions,
        SCHEMAS["event_history"],
        {"valid_from": "uploaded_at", "upload": "source_file"},
    )


def record_uploads(
    store: Store, review_rows: DataFrame, marks: Markers | None = None
) -> None:
    """Update ``event_history`` incrementally with uploads and newly stored events.

    Only events with a new patch are recomputed, and only their months are rewritten. A patch for an
    unknown id creates no version, but takes effect if that event is stored later.
    """
    draft = store.draft()
    history = store.read("event_history")
    saved_patches = store.read("history_patches")
    lines = cast_sheet_columns(review_rows.select(saved_patches.columns)).filter(
        isnotnull("event_id")
    )
    baselines = history.filter(col("version") == 0).select(_BASELINE_COLUMNS)
    stored_events = store.read("downtime_events")

    def save_patches() -> DataFrame:
        incoming = materialize(keep_first(lines, _PATCH_KEY, ["row_no"]))
        existing = filter_by_parents(saved_patches, incoming, "event_id")
        return draft.append(
            "history_patches",
            incoming.join(existing, [*_PATCH_KEY, "row_no"], "left_anti"),
        )

    def find_new_events() -> DataFrame:
        new_ids = materialize(
            stored_events.select("event_id").join(baselines, "event_id", "left_anti")
        )
        return filter_by_parents(
            stored_events.select(_BASELINE_COLUMNS), new_ids, "event_id"
        )

    with scratch_scope(store.spark):
        new_patches, new_events = run_concurrently(
            store.spark, save_patches, find_new_events
        )
        patches = saved_patches.unionByName(new_patches)
        revised_events = filter_by_parents(baselines, new_patches, "event_id")
        events = materialize(
            revised_events.unionByName(
                filter_by_parents(new_events, patches, "event_id")
            )
        )
        event_patches = keep_first(
            filter_by_parents(patches, events, "event_id"), _PATCH_KEY, ["row_no"]
        )
        versions = materialize(build_event_versions(events, event_patches))

        updates = delete_by_key(versions, new_events, ["event_id"])
        draft.rewrite(
            "event_history",
            revised_events,
            lambda df: replace_by_key(df, updates, ["event_id"]),
        )
        baseline_defaults = {"version": lit(0), "changed_fields": array()}
        unpatched = new_events.join(events, "event_id", "left_anti").withColumns(
            baseline_defaults
        )
        inserts = filter_by_parents(versions, new_events, "event_id").unionByName(
            unpatched, allowMissingColumns=True
        )
        draft.append("event_history", inserts)
    store.publish(draft, marks)


def read_events_as_of(store: Store, as_of: datetime) -> DataFrame:
    """Return the event table with its writable fields as they were at ``as_of``, for point-in-time reporting.

    Uploads made exactly at ``as_of`` are included. Events not yet in the history keep their stored values.
    """
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of_ts)
    snapshot = store.read("event_history").filter(has_started & not_expired)
    events = store.read("downtime_events")
    past_values = col("_then")
    return (
        events.join(
            snapshot.select("event_id", struct(*WRITABLE_FIELDS).alias("_then")),
            "event_id",
            "left",
        )
        .withColumns(
            {
                name: when(past_values.isNull(), col(name)).otherwise(past_values[name])
                for name in WRITABLE_FIELDS
            }
        )
        .select(events.columns)
    )


def compute_restatements(history: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate changes to the chargeable figures by airline, reference month and upload month.

    Events are counted each time they are ``charged`` or ``released``, and ``hours_moved`` is the net change in
    chargeable hours, ignoring null and negative durations.
    """
    chargeable_changes = history.filter(
        array_contains("changed_fields", "chargeable")
    ).drop("reference_month")
    is_charged = col("chargeable")
    hours = null_if_negative(col("downtime_hours"))
    return (
        lookup_join(
            chargeable_changes,
            events.select("event_id", "airline", "reference_month", "downtime_hours"),
            ["event_id"],
            "inner",
        )
        .groupBy(
            "airline",
            "reference_month",
            month_start(col("valid_from")).alias("edited_in"),
        )
        .agg(
            count_if(is_charged).alias("charged"),
            count_if(~is_charged).alias("released"),
            total(when(is_charged, hours).otherwise(-hours)).alias("hours_moved"),
        )
    )


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the uploads, and return every version of each stored event with its validity interval."""
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    record_uploads(store, uploads)
    return store.read("event_history").drop("reference_month")


def chargeable_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to each month's originally reported chargeable downtime, grouped by upload month."""
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    record_uploads(store, uploads)
    return compute_restatements(
        store.read("event_history"), store.read("downtime_events")
    )
