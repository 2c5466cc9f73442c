"""The amend job: apply corrections from re-sent deliveries to the stored events.

An airline that learns an aircraft's actual release time re-sends the event, and the ingest rejects it as a duplicate.
This job compares the version that an event was loaded from with the latest one delivered, and writes each difference
unless an analyst has changed that field in the meantime.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    arrays_overlap,
    col,
    concat,
    count,
    equal_null,
    isnotnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from groundtime.functions.records import labels_where
from groundtime.operators.bloom import may_share_key, split_by_bloom_filter
from groundtime.operators.changes import patch_by_id
from groundtime.operators.joins import lookup_join
from groundtime.operators.ordered import keep_first
from groundtime.plans.ingest import Deliveries, Rules, ingest
from groundtime.runtime.scratch import materialize, scratch_scope, run_concurrently
from groundtime.schemas import CANONICAL_FIELDS, DOUBLE, ROW_ID, SCHEMAS, SHARE_FIELDS
from groundtime.sources.dropzone import DEFAULT_WINDOW, RunWindow
from groundtime.sources.store import Store, create_temp_store
from groundtime.sources.tables import empty_table

# These fields identify a delivered row's source and its event. All other fields can be corrected.
_FIXED = (
    *ROW_ID,
    "feed",
    "reference_month",
    "registration",
    "start_date",
    "start_time",
)
AMENDABLE_FIELDS = tuple(name for name in CANONICAL_FIELDS if name not in _FIXED)
# Groups of fields that would become inconsistent if only some of them were corrected.
LINKED_FIELDS = (["release_date", "release_time", "downtime_hours"], list(SHARE_FIELDS))


def _select_field_names(predicate: Callable[[str], Column]) -> Column:
    return labels_where({name: predicate(name) for name in AMENDABLE_FIELDS})


def _field_differs(left: str, right: str, name: str) -> Column:
    """Return whether a field differs between two versions, using a null-safe comparison.

    Doubles are rounded first because they are sums, whose last digits depend on summation order.
    """
    values = (col(version)[name] for version in (left, right))
    return ~equal_null(
        *(
            F.round(value, 6) if CANONICAL_FIELDS[name] == DOUBLE else value
            for value in values
        )
    )


def _pair_with_latest_version(
    outcomes: DataFrame, files: DataFrame, key: list[str]
) -> DataFrame:
    """Pair each superseded version of an event (``old``) with its latest version (``new``)."""
    file_times = (
        files.groupBy("source_file")
        .agg(F.max("delivered_at").alias("delivered_at"))
        .dropna()
    )
    eligible = outcomes.filter(
        col("outcome").isin("inserted", "already_loaded", "duplicate")
        & isnotnull("start_date")
    )
    # Most events are sent only once, so filter them out early to avoid shuffling their narrative text.
    candidates, _ = split_by_bloom_filter(
        eligible, eligible.groupBy(key).count().filter(col("count") > 1), key
    )
    versions = lookup_join(
        keep_first(candidates, [*key, "source_file"], ["row_no"]),
        file_times,
        ["source_file"],
        "inner",
    )
    versions = materialize(
        versions.select(
            *key, "delivered_at", struct(*ROW_ID, *AMENDABLE_FIELDS).alias("old")
        )
    )
    latest = (
        versions.groupBy(key)
        .agg(
            max_by("old", struct("delivered_at", "old.source_file")).alias("new"),
            count("*").alias("versions"),
        )
        .filter(col("versions") > 1)
    )
    paired = lookup_join(versions, latest, key, "inner", nulls_match=True).select(
        *key, "old.source_file", "old", "new"
    )
    return paired.filter(col("source_file") != col("new.source_file"))


def find_amendments(
    outcomes: DataFrame,
    files: DataFrame,
    events: DataFrame,
    event_key: Sequence[str] = Rules.event_key,
) -> DataFrame:
    """Return stored events with pending corrections, with their ``amended_fields``, ``held_fields`` and updated values.

    ``outcomes`` come from an ingest, and ``files`` maps each ``source_file`` to its ``delivered_at``. An event's
    version in a file is its first row there, and versions are ordered by delivery time, then path. Only events with a
    start date are amended, and only if their source file appears in ``outcomes``. A null never overwrites a value.

    A correction is held back as a conflict if the stored value matches neither the old nor the new value. Corrections
    to fields linked to such a field are also held back.
    """
    join_keys = [*event_key, "source_file"]
    resent = materialize(_pair_with_latest_version(outcomes, files, list(event_key)))
    stored = events.filter(may_share_key(resent, join_keys))
    stored = stored.select(
        "event_id",
        "reference_month",
        *join_keys,
        struct(*AMENDABLE_FIELDS).alias("now"),
    )

    def is_corrected(name: str) -> Column:
        return (
            col("new")[name].isNotNull()
            & _field_differs("new", "old", name)
            & _field_differs("new", "now", name)
        )

    edited = _select_field_names(
        lambda name: _field_differs("now", "old", name)
        & _field_differs("now", "new", name)
    )
    linked_groups = map(lit, LINKED_FIELDS)
    held_groups = (
        when(arrays_overlap("edited", group), group).otherwise(array())
        for group in linked_groups
    )
    updated_cols = (
        when(array_contains("amended_fields", name), col("new")[name])
        .otherwise(col("now")[name])
        .alias(name)
        for name in AMENDABLE_FIELDS
        if name not in event_key
    )
    joined = lookup_join(
        stored, resent, join_keys, "inner", nulls_match=True
    ).withColumnRenamed("source_file", "loaded_from")
    return (
        materialize(
            joined.withColumns(
                {"corrected": _select_field_names(is_corrected), "edited": edited}
            )
        )
        .filter(size("corrected") > 0)
        .withColumn(
            "held_fields", array_intersect("corrected", concat("edited", *held_groups))
        )
        .withColumn("amended_fields", array_except("corrected", "held_fields"))
        .select("*", "new.source_file", "new.row_no", *updated_cols)
        .drop("old", "new", "now", "corrected", "edited")
    )


def _apply_patches(events: DataFrame, patches: DataFrame) -> DataFrame:
    """Return all events with ``patches`` applied. A Bloom filter limits the shuffle to events that may have a patch."""
    candidates, unaffected = split_by_bloom_filter(events, patches, ["event_id"])
    return (
        patch_by_id(candidates, patches, "event_id")
        .select(events.columns)
        .unionByName(unaffected)
    )


def amend_events(
    store: Store,
    outcomes: DataFrame,
    files: DataFrame,
    event_key: Sequence[str] = Rules.event_key,
) -> DataFrame:
    """Apply the corrections from ``find_amendments``, append them to ``event_amendments``, and return them.

    Each event's ``source_file`` is set to the file that corrected it, so reruns are idempotent and a third version is
    compared with the second. Only the affected month partitions are rewritten.
    """
    draft = store.draft()
    with scratch_scope(store.spark):
        corrections = find_amendments(
            outcomes, files, store.read("downtime_events"), event_key
        )
        if corrections.isEmpty():
            return empty_table(store.spark, "event_amendments")
        patch_events = partial(
            _apply_patches,
            patches=corrections.select("event_id", "source_file", *AMENDABLE_FIELDS),
        )
        amendments, _ = run_concurrently(
            store.spark,
            partial(
                draft.append,
                "event_amendments",
                corrections.withColumn("version", lit(draft.version)),
            ),
            partial(draft.rewrite, "downtime_events", corrections, patch_events),
        )
    store.publish(draft)
    return amendments


def amend_resent_events(
    spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Ingest, apply the corrections in re-sent files, and return each corrected event with its release and station."""
    drop_files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{data_dir}/drop_files.parquet"
    )
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    store = create_temp_store(spark, data_dir)
    outcomes = ingest(
        store,
        Deliveries.from_tables(drop_files, sheet_rows),
        interruptions,
        Rules(window),
    )
    return amend_events(store, outcomes, drop_files).drop("event_id", "version")
