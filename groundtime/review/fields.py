"""Determine at runtime which sheet columns are writable, based on the event table's field metadata."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, equal_null, inline, lit, struct
from pyspark.sql.types import StructField, StructType

from groundtime.operators.shaping import LEVEL_SEPARATOR
from groundtime.review.edits import Edits
from groundtime.review.sync import values_to_write
from groundtime.schemas import IDENTITY_FIELDS, ROW_ID

WRITABLE = "writable"


def mark_calculated_fields(
    event_schema: StructType, calculated_fields: Collection[str]
) -> StructType:
    """Return the schema with only ``calculated_fields`` marked as calculated, preserving other metadata."""
    if unknown_fields := sorted(set(calculated_fields) - set(event_schema.names)):
        raise ValueError(f"Events have no field {', '.join(unknown_fields)}.")
    fields_with_metadata = (
        (field, field.metadata | {"calculated": field.name in calculated_fields})
        for field in event_schema
    )
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=metadata)
            for field, metadata in fields_with_metadata
        ]
    )


def get_column_roles(
    columns: Iterable[str], event_schema: StructType
) -> dict[str, str]:
    """Map each column to its first matching role: ``identity``, ``child``, ``unknown``, ``calculated`` or ``writable``.

    Unknown columns, such as an analyst's own notes, are those missing from the event schema. Upload metadata
    columns (source file, row number and upload time) are not part of the sheet and are excluded.
    """

    def get_role(name: str) -> str:
        if name in IDENTITY_FIELDS:
            return "identity"
        if LEVEL_SEPARATOR in name:
            return "child"
        if name not in event_schema.names:
            return "unknown"
        return (
            "calculated" if event_schema[name].metadata.get("calculated") else WRITABLE
        )

    return {
        name: get_role(name) for name in columns if name not in (*ROW_ID, "uploaded_at")
    }


def get_writable_columns(columns: Iterable[str], event_schema: StructType) -> list[str]:
    """Return the sheet columns that an upload writes to the event table."""
    return [
        name
        for name, role in get_column_roles(columns, event_schema).items()
        if role == WRITABLE
    ]


def count_edits_by_column(
    review_rows: DataFrame, events_before: DataFrame, events_after: DataFrame
) -> DataFrame:
    """Return one row per sheet column with its ``role`` and the number of events ``edited`` and ``changed``.

    An edit is a value in an event's first row that differs from the one in ``events_before`` and, for rich text,
    from its plain text too. Changes are counted in ``events_after``, the table as written, so the difference
    between the counts is the number of edits that were not applied.
    """
    roles = get_column_roles(review_rows.columns, events_before.schema)
    fields = [
        name for name in roles if name in events_before.columns and name != "event_id"
    ]
    event_struct = struct("event_id", *fields)
    joined = (
        Edits(review_rows, fields=fields)
        .patches.select("event_id", event_struct.alias("_patch"))
        .join(events_before, "event_id")
        .join(events_after.select("event_id", event_struct.alias("_after")), "event_id")
    )
    new_values = values_to_write(col("_patch"), fields=fields)

    def summarize_column(name: str, role: str) -> Column:
        is_edited = is_changed = lit(False)
        if name in fields:
            is_edited = new_values[name].isNotNull() & ~equal_null(
                new_values[name], name
            )
            is_changed = ~equal_null(col("_after")[name], name)
        counts = count_if(is_edited).alias("edited"), count_if(is_changed).alias(
            "changed"
        )
        return struct(lit(name).alias("field"), lit(role).alias("role"), *counts)

    summaries = array(*(summarize_column(name, role) for name, role in roles.items()))
    return joined.agg(summaries.alias("columns")).select(inline("columns"))
