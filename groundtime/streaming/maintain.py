"""Streaming jobs that maintain tables incrementally. Results are independent of arrival order and batch boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from groundtime.feeds.airlines import BUILT_IN
from groundtime.feeds.interruptions import filter_in_scope
from groundtime.feeds.matching import DEFECT_KEY
from groundtime.feeds.spec import Feeds
from groundtime.functions.identifiers import ata_key
from groundtime.functions.text import trimmed
from groundtime.operators.changes import filter_by_parents, replace_by_key
from groundtime.operators.joins import lookup_join
from groundtime.operators.ordered import keep_first
from groundtime.reports.downtime import aggregate_by_start_month
from groundtime.review.replay import compact_patches
from groundtime.review.sheet import cast_sheet_columns
from groundtime.review.sync import values_to_write
from groundtime.runtime.scratch import materialize
from groundtime.schemas import SCHEMAS, WRITABLE_FIELDS
from groundtime.sources.store import Markers, Store, create_temp_store
from groundtime.sources.tables import stream_table
from groundtime.streaming.runner import DAILY_INTERVAL, start

_PATCH_KEY = ["event_id", "source_file"]


def _apply_patches_in_order(patches: DataFrame, events: DataFrame) -> DataFrame:
    """Apply patches to the matching stored events in upload order."""
    compacted = compact_patches(materialize(patches))
    patch_structs = compacted.select(
        "event_id", "uploads", struct(*WRITABLE_FIELDS, "rewritten").alias("patch")
    )
    values = values_to_write(col("patch"), replayed=True)
    fields = (coalesce(value, name).alias(name) for name, value in values.items())
    return patch_structs.join(events, "event_id").select(
        "event_id", "uploads", *fields, "reference_month"
    )


def patch_events(
    store: Store, review_rows: DataFrame, interval: str | None = DAILY_INTERVAL
) -> StreamingQuery:
    """Maintain ``patched_events`` by applying all uploads received so far to the stored events, oldest first.

    The patch history is retained in ``review_patches`` because an older upload, or an earlier row of a known
    upload, may arrive late. Each batch recomputes only the affected events and rewrites only their month partitions.
    """

    def publish_batch(batch_df: DataFrame, markers: Markers) -> None:
        draft = store.draft()
        incoming = draft.append(
            "review_patches", keep_first(batch_df, _PATCH_KEY, ["row_no"])
        )
        existing = filter_by_parents(
            store.read("review_patches"),
            incoming.select("event_id").distinct(),
            "event_id",
        )
        patches = keep_first(existing.unionByName(incoming), _PATCH_KEY, ["row_no"])
        patched = materialize(
            _apply_patches_in_order(patches, store.read("downtime_events"))
        )
        draft.rewrite(
            "patched_events",
            patched,
            lambda df: replace_by_key(df, patched, ["event_id"]),
        )
        store.publish(draft, markers)

    stream = cast_sheet_columns(
        review_rows.select(SCHEMAS["review_patches"].names)
    ).filter(isnotnull("event_id"))
    return start(stream, store, "patch_events", publish_batch, interval)


def open_events(events: DataFrame, feeds: Feeds = BUILT_IN) -> DataFrame:
    """Return events that lack a valid problem id, with the join keys for matching them to interruptions."""
    has_problem_id = col("problem_id").rlike(r"\A\d+(\.0+)?\z").eqNullSafe(True)
    join_keys = (
        feeds.of_airline(col("airline")),
        "start_date",
        trimmed("registration"),
        ata_key("ata_chapter"),
    )
    keyed_events = events.filter(~has_problem_id).select(
        "reference_month", "event_id", *join_keys
    )
    required_cols = ["event_id", "feed", *DEFECT_KEY]
    return keyed_events.toDF("reference_month", *required_cols).dropna(
        subset=required_cols
    )


def backfill_problems(
    store: Store,
    interruptions: DataFrame,
    feeds: Feeds = BUILT_IN,
    interval: str | None = DAILY_INTERVAL,
) -> StreamingQuery:
    """Upsert into ``backfilled_problems`` the lowest matching problem id for each event stored without one.

    Open events come from the store's snapshot at job start. State is held only for interruptions
    that match an open event, and per join key rather than per event-interruption pair.
    """
    join_keys = ["feed", *DEFECT_KEY]
    pending_events = open_events(store.read("downtime_events"), feeds)
    matches = (
        filter_in_scope(interruptions, feeds)
        .select("problem_id", *join_keys)
        .join(pending_events.select(join_keys).distinct(), join_keys, "left_semi")
        .dropDuplicates(["problem_id"])
        .groupBy(join_keys)
        .agg(F.min("problem_id").alias("problem_id"), count("*").alias("matches"))
    )

    def publish_batch(changed_keys: DataFrame, markers: Markers) -> None:
        updates = materialize(
            lookup_join(pending_events, changed_keys, join_keys, "inner").drop(
                *join_keys
            )
        )
        draft = store.draft()
        draft.rewrite(
            "backfilled_problems",
            updates,
            lambda df: replace_by_key(df, updates, ["event_id"]),
        )
        store.publish(draft, markers)

    return start(matches, store, "backfill_problems", publish_batch, interval, "update")


def total_downtime(
    store: Store, events: DataFrame, interval: str | None = DAILY_INTERVAL
) -> StreamingQuery:
    """Maintain ``downtime_totals`` by airline and start month. These aggregates are the only streaming state."""

    def publish_batch(totals: DataFrame, markers: Markers) -> None:
        draft = store.draft()
        draft.replace("downtime_totals", totals)
        store.publish(draft, markers)

    return start(
        aggregate_by_start_month(events),
        store,
        "total_downtime",
        publish_batch,
        interval,
        "complete",
    )


def stream_review_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch events from a stream of uploaded rows, and return the patched events."""
    store = create_temp_store(spark, data_dir)
    patch_events(
        store, stream_table(spark, data_dir, "review_rows"), interval=None
    ).awaitTermination()
    return store.read("patched_events").drop("reference_month")


def stream_interruption_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing problem ids from a stream of interruptions, and return them by event."""
    store = create_temp_store(spark, data_dir)
    backfill_problems(
        store, stream_table(spark, data_dir, "interruptions"), interval=None
    ).awaitTermination()
    return store.read("backfilled_problems").drop("reference_month")


def stream_downtime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of events by airline and start month, and return the totals."""
    store = create_temp_store(spark, data_dir)
    total_downtime(
        store, stream_table(spark, data_dir, "downtime_events"), interval=None
    ).awaitTermination()
    return store.read("downtime_totals")
