"""Order-dependent operators that avoid shuffling all rows of a key to one task.

Each key's rows are split into consecutive *chunks*. Window functions run within a chunk, and one small
summary row per chunk carries state across chunk boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from groundtime.operators.joins import lookup_join
from groundtime.runtime.scratch import materialize

CHUNK_COLUMN = "_chunk"


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key by ``order``. Partial aggregation shuffles one row per key per task."""
    value_cols = [name for name in rows.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order))
    return rows.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def chunk_by_partition(rows: DataFrame) -> DataFrame:
    """Assign one chunk per partition. The result is materialized so all consumers see the same boundaries."""
    return materialize(rows.withColumn(CHUNK_COLUMN, spark_partition_id()))


def chunk_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows into ordered chunks of similar size, regardless of key and order value distribution."""
    return chunk_by_partition(rows.repartitionByRange(*keys, *order))


def chunk_by_position(rows: DataFrame, position_col: str, chunk_size: int) -> DataFrame:
    """Split rows into chunks of at most ``chunk_size`` using a unique integer position."""
    return rows.withColumn(CHUNK_COLUMN, floor(col(position_col) / chunk_size))


def _add_prefix_aggregate(
    chunked: DataFrame,
    keys: Sequence[str],
    chunk_agg: Column,
    combine_fn: Callable[[str], Column],
) -> DataFrame:
    """Add ``_group`` (the key struct) and ``_carry`` (the aggregate over the key's preceding chunks)."""
    grouped = chunked.withColumn("_group", struct(*keys))
    preceding_chunks = (
        Window.partitionBy("_group")
        .orderBy(CHUNK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        grouped.groupBy("_group", CHUNK_COLUMN)
        .agg(chunk_agg.alias("_summary"))
        .select(
            "_group",
            CHUNK_COLUMN,
            combine_fn("_summary").over(preceding_chunks).alias("_carry"),
        )
        .filter(isnotnull("_carry"))
    )
    return grouped.join(prefix_aggs, ["_group", CHUNK_COLUMN], "left")


def _add_running_extreme(
    chunked: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
    agg_fn: Callable[..., Column],
    merge_fn: Callable[..., Column],
) -> DataFrame:
    preceding_rows = (
        Window.partitionBy("_group", CHUNK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _add_prefix_aggregate(chunked, keys, agg_fn(value), agg_fn)
        .withColumn(output_col, merge_fn(agg_fn(value).over(preceding_rows), "_carry"))
        .drop("_group", "_carry", CHUNK_COLUMN)
    )


def add_preceding_max(
    chunked: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows with the same key.

    If ``value`` is a struct starting with the order columns, this gives the previous row, like ``lag``.
    """
    return _add_running_extreme(
        chunked, keys, order, value, output_col, F.max, greatest
    )


def add_preceding_min(
    chunked: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the minimum ``value`` over the preceding rows with the same key."""
    return _add_running_extreme(chunked, keys, order, value, output_col, F.min, least)


def add_preceding_non_null(
    chunked: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of each field's last non-null value over the preceding rows with the same key.

    The chunk column is retained for another pass. Only the few keys that span multiple chunks are aggregated.
    """

    def get_last_non_null(window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return struct(
            *(
                last(field, ignorenulls=True).over(preceding_rows).alias(field)
                for field in fields
            )
        )

    grouped = chunked.withColumn("_group", struct(*keys))
    multi_chunk_keys = (
        grouped.groupBy("_group")
        .agg((F.min(CHUNK_COLUMN) < F.max(CHUNK_COLUMN)).alias("_divided"))
        .filter(col("_divided"))
    )
    prefix_aggs = (
        lookup_join(grouped, multi_chunk_keys, ["_group"], "left_semi")
        .groupBy("_group", CHUNK_COLUMN)
        .agg(
            *(
                max_by(field, when(isnotnull(field), struct(*order))).alias(field)
                for field in fields
            )
        )
        .select(
            "_group",
            CHUNK_COLUMN,
            get_last_non_null(Window.partitionBy("_group").orderBy(CHUNK_COLUMN)).alias(
                "_carry"
            ),
        )
    )
    merged = struct(
        *(coalesce(f"_own.{field}", f"_carry.{field}").alias(field) for field in fields)
    )
    return (
        grouped.withColumn(
            "_own",
            get_last_non_null(
                Window.partitionBy("_group", CHUNK_COLUMN).orderBy(*order)
            ),
        )
        .join(prefix_aggs, ["_group", CHUNK_COLUMN], "left")
        .select(*chunked.columns, merged.alias(output_col))
    )


def add_row_index(
    chunked: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index within each key."""
    chunk_row_number = row_number().over(
        Window.partitionBy("_group", CHUNK_COLUMN).orderBy(*order)
    )
    return (
        _add_prefix_aggregate(chunked, keys, count("*"), F.sum)
        .withColumn(output_col, coalesce("_carry", lit(0)) + chunk_row_number - 1)
        .drop("_group", "_carry", CHUNK_COLUMN)
    )


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    column: str,
    chunk_rows: int = 8192,
) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value for the same key."""
    value = col(column)
    indexed_value = when(value.isNotNull(), struct(position_col, column))
    with_previous = add_preceding_max(
        chunk_by_position(rows, position_col, chunk_rows),
        keys,
        [position_col],
        indexed_value,
        "_above",
    )
    return with_previous.withColumn(
        column, coalesce(value, col("_above")[column])
    ).drop("_above")
