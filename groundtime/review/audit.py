"""Audit reports on the outcome of uploaded rows and edits."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    count,
    count_distinct,
    equal_null,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from groundtime.functions.records import (
    count_non_null,
    first_error,
    labels_where,
    to_sparse_json,
)
from groundtime.functions.text import has_text, plain_text
from groundtime.operators.changes import DELETED, INSERTED
from groundtime.operators.joins import flag_members, lookup_join, disable_broadcast
from groundtime.operators.ordered import keep_first
from groundtime.review.edits import Edits
from groundtime.review.replay import UPLOAD_ORDER
from groundtime.review.sheet import cast_cell, cast_sheet_columns
from groundtime.review.sync import Sync, values_to_write
from groundtime.schemas import (
    DATE,
    REVIEW_FIELDS,
    RICH_TEXT_FIELDS,
    ROW_ID,
    SCHEMAS,
    WRITABLE_FIELDS,
)
from groundtime.sources.tables import make_table_reader


def compute_row_outcomes(review_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Validate each uploaded row and list its ``errors``. Only a bad ID fails the row; an invalid date is skipped."""
    has_id = has_text("event_id").eqNullSafe(True)
    date_columns = (
        name
        for name, field_type in REVIEW_FIELDS.items()
        if field_type == DATE and name in review_rows.columns
    )
    errors = labels_where(
        {
            "MISSING_ID": ~has_id,
            "UNKNOWN_ID": has_id & ~col("stored"),
            **{
                f"INVALID_DATE:{name}": has_text(name) & cast_cell(name).isNull()
                for name in date_columns
            },
        }
    )
    return flag_members(
        review_rows,
        disable_broadcast(events),
        ["event_id"],
        "stored",
        spread_nulls_by=ROW_ID,
    ).select(
        *ROW_ID,
        "event_id",
        (has_id & col("stored")).alias("success"),
        errors.alias("errors"),
    )


def filter_error_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes with at least one error, adding a ``first_error`` column."""
    return outcomes.filter(array_size("errors") > 0).withColumn(
        "first_error", first_error("errors")
    )


def build_sparse_patches(review_rows: DataFrame) -> DataFrame:
    """Serialize each event's patch as a JSON ``record`` of its ID and non-null writable fields."""
    patches = Edits(review_rows).patches
    record = to_sparse_json(
        patches.schema[name] for name in ("event_id", *WRITABLE_FIELDS)
    )
    return patches.select(
        "event_id",
        record.alias("record"),
        count_non_null(WRITABLE_FIELDS).alias("field_count"),
    )


def _fields_to_string_array(get_column: Callable[[str], Column]) -> Column:
    """Pack the writable fields into a string array, in sheet column order."""
    return array(*(get_column(name).cast("string") for name in WRITABLE_FIELDS))


def _unpivot_fields(
    df: DataFrame, keep: list[str], old_values: Column, new_values: Column
) -> DataFrame:
    """Unpivot to one row per ``field`` with its ``old_value`` and ``new_value``, dropping null new values."""
    fields = arrays_zip(
        lit(list(WRITABLE_FIELDS)).alias("field"),
        old_values.alias("old_value"),
        new_values.alias("new_value"),
    )
    return df.select(*keep, inline(fields)).filter(isnotnull("new_value"))


def _diff_fields(
    df: DataFrame, keep: list[str], old_values: Column, new_values: Column
) -> DataFrame:
    return _unpivot_fields(df, keep, old_values, new_values).filter(
        ~equal_null("old_value", "new_value")
    )


def find_field_changes(review_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Return each stored field the upload changes, with old and new values as strings and the source row."""
    patches = Edits(review_rows).patches.select(
        "event_id", *ROW_ID, struct(*WRITABLE_FIELDS).alias("patch")
    )
    joined = events.select("event_id", *WRITABLE_FIELDS).join(patches, "event_id")
    new_values = values_to_write(col("patch"))
    changes = _diff_fields(
        joined,
        ["event_id", *ROW_ID],
        _fields_to_string_array(col),
        _fields_to_string_array(new_values.get),
    )
    return changes.select("event_id", "field", "old_value", "new_value", *ROW_ID)


def find_discarded_edits(review_rows: DataFrame) -> DataFrame:
    """Summarize, per event and field, the values discarded because the event's first row takes precedence."""
    typed_rows = cast_sheet_columns(
        review_rows.select("event_id", *ROW_ID, *WRITABLE_FIELDS)
    ).filter(isnotnull("event_id"))
    # An event's rows mostly repeat the same values, so aggregate duplicates before comparing.
    variants = typed_rows.groupBy(
        "event_id", _fields_to_string_array(col).alias("values")
    ).agg(count("*").alias("lines"), F.min(struct(*ROW_ID)).alias("first_line"))
    first_values = variants.groupBy("event_id").agg(
        min_by("values", "first_line").alias("kept")
    )
    conflicts = lookup_join(variants, first_values, ["event_id"], "inner").filter(
        col("values") != col("kept")
    )
    return (
        _diff_fields(
            conflicts, ["event_id", "lines", "first_line"], col("kept"), col("values")
        )
        .groupBy("event_id", "field", col("old_value").alias("kept_value"))
        .agg(
            min_by("new_value", "first_line").alias("first_lost_value"),
            F.sum("lines").alias("lost_rows"),
            count_distinct("new_value").alias("lost_values"),
        )
    )


def find_reverted_edits(review_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Find fields that one upload changed and a later upload reverted to the stored value.

    This happens when two analysts work from the same export. Uploads are ordered by ``uploaded_at``, and
    ``undone_by`` is the latest one containing the stored value, with or without its markup.
    """
    rows_with_id = review_rows.filter(has_text("event_id")).select(
        "event_id", "row_no", *UPLOAD_ORDER, *WRITABLE_FIELDS
    )
    patches = keep_first(rows_with_id, ["event_id", "source_file"], ["row_no"])
    uploaded = cast_sheet_columns(patches, WRITABLE_FIELDS).select(
        "event_id", *UPLOAD_ORDER, _fields_to_string_array(col).alias("new_value")
    )
    exported_values = _fields_to_string_array(
        lambda name: plain_text(name) if name in RICH_TEXT_FIELDS else col(name)
    )
    old_values = arrays_zip(
        _fields_to_string_array(col).alias("stored"), exported_values.alias("exported")
    )
    stored = disable_broadcast(events.select("event_id", *WRITABLE_FIELDS))
    joined = lookup_join(uploaded, stored, ["event_id"], "inner")
    unpivoted = _unpivot_fields(
        joined, ["event_id", *UPLOAD_ORDER], old_values, col("new_value")
    )

    matches_stored = equal_null("old_value.stored", "new_value") | equal_null(
        "old_value.exported", "new_value"
    )
    upload = struct(*UPLOAD_ORDER, "new_value")
    return (
        unpivoted.filter(isnotnull("old_value.exported"))
        .groupBy("event_id", "field")
        .agg(
            F.max(when(~matches_stored, upload)).alias("edit"),
            F.max(when(matches_stored, upload)).alias("undo"),
        )
        .filter(col("undo") > col("edit"))
        .select(
            "event_id",
            "field",
            col("undo.new_value").alias("stored_value"),
            col("edit.new_value").alias("edited_value"),
            col("edit.source_file").alias("edited_in"),
            col("undo.source_file").alias("undone_by"),
        )
    )


def sparse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded event's patch as a JSON record of its non-null writable fields."""
    review_rows = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    return build_sparse_patches(review_rows)


def review_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the event fields that the uploads change, with old and new values."""
    review_rows = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return find_field_changes(review_rows, events)


def review_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits that are discarded because they are not in their event's first row."""
    review_rows = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    return find_discarded_edits(review_rows)


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits reverted to the stored value by a later upload based on a stale export."""
    review_rows = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return find_reverted_edits(review_rows, events)


def _get_pending_links(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    review_rows = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    sync = Sync(Edits(review_rows), make_table_reader(spark, data_dir), version=0)
    fail_links = sync.outcome("fail_link").withColumn("entity", lit("fail_link"))
    root_links = sync.outcome("root_link").withColumn("entity", lit("root_link"))
    return fail_links.unionByName(root_links, allowMissingColumns=True).filter(
        col("action") == action
    )


def new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the event-to-code links that the uploads would insert. Nothing is written."""
    return _get_pending_links(spark, data_dir, INSERTED).select(
        "entity", "event_id", "name"
    )


def stale_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored event-to-code links that the uploads would delete. Nothing is written."""
    return _get_pending_links(spark, data_dir, DELETED).select(
        "entity", "link_id", "event_id", "name"
    )
