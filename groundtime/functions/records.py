"""Column expressions for the records and error lists exchanged with external systems."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_size,
    col,
    get,
    isnan,
    isnotnull,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from groundtime.functions.text import null_if_empty


def _null_if_unpopulated(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        return null_if_empty(value).alias(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return when(~isnan(value), value).alias(field.name)
    return value


def to_sparse_json(fields: Iterable[StructField]) -> Column:
    """Serialise fields to a JSON object, omitting nulls, empty strings and NaN. False and 0 are kept."""
    return to_json(
        struct(*map(_null_if_unpopulated, fields)), {"ignoreNullFields": "true"}
    )


def count_non_null(column_names: Iterable[str]) -> Column:
    """Count how many of the given columns are non-null in each row."""
    return array_size(array_remove(array(*map(isnotnull, column_names)), False))


def labels_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def first_error(errors: Column | str) -> Column:
    """Return the first element of an error array, or null if it is empty."""
    return get(errors, 0)
