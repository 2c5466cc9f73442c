"""Detect the header row of each sheet and join it to the data rows.

Sheets are stored as rows of ``row_no`` and ``cells``. Sheet sizes can be heavily skewed, so headers are found by
aggregation and attached with a salted join. A short sheet has one salt bucket (``_lane``) and a long one has many.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    get,
    lit,
    lower,
    pmod,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from groundtime.functions.text import has_text, trimmed

# A row with fewer named cells is treated as a title row rather than a header.
MIN_HEADER_CELLS = 5

_SALT_BUCKET_ROW_BITS = 12
_MAX_SALT_BUCKETS = 4096


def _lane() -> Column:
    return pmod(shiftright("row_no", _SALT_BUCKET_ROW_BITS), lit(_MAX_SALT_BUCKETS))


def _is_header_cell(cell: Column) -> Column:
    # Fast path: nearly every cell starts with a visible ASCII character, and a range check is cheaper than a regex.
    return (cell.between("!", "~") | has_text(cell)) & ~cell.contains("Unnamed")


def hint_build_side(headers: DataFrame) -> DataFrame:
    """Mark unmaterialized headers as the build side of a shuffle hash join.

    Spark estimates them to be as large as their source rows, and would otherwise sort or even broadcast those rows.
    """
    return headers.hint("shuffle_hash")


def is_filled_row() -> Column:
    """Return whether a row has at least one non-blank cell."""
    return has_text(array_join("cells", ""))


def find_headers(
    df: DataFrame, sheet_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per sheet with ``header_row_no``, normalised ``column_names`` and salt buckets (``lanes``).

    ``sheet_keys`` lists the columns that identify a sheet, and ``extra_aggs`` are additional aggregates.
    ``header_row_no`` and ``column_names`` are null for a sheet without a header.
    """
    header_cells = F.filter("cells", _is_header_cell)
    candidate = when(
        array_size(header_cells) >= MIN_HEADER_CELLS, struct("row_no", "cells")
    )
    return (
        df.withColumns({"_candidate": candidate, "_lane": _lane()})
        # Paths share a long prefix, so a leading hash avoids most string comparisons in the sort aggregate.
        .groupBy(xxhash64(*sheet_keys).alias("_hash"), *sheet_keys)
        .agg(
            F.min("_candidate").alias("_header"),
            collect_set("_lane").alias("lanes"),
            *extra_aggs
        )
        .withColumns(
            {
                "header_row_no": col("_header.row_no"),
                "column_names": transform(
                    "_header.cells", lambda cell: lower(trimmed(cell))
                ),
            }
        )
        .drop("_hash", "_header")
    )


def attach_headers(
    df: DataFrame, headers: DataFrame, sheet_keys: Sequence[str]
) -> DataFrame:
    """Join ``headers``, from ``find_headers``, to each row on the sheet keys and salt bucket."""
    salted_headers = headers.withColumn("_lane", explode("lanes")).drop("lanes")
    return (
        df.withColumn("_lane", _lane())
        .join(salted_headers, [*sheet_keys, "_lane"])
        .drop("_lane")
    )


def bind_columns(
    df: DataFrame,
    headers: DataFrame,
    fields: Sequence[str],
    header_names: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Extract ``fields`` as columns from the non-blank rows below the header. Expects one sheet per file.

    ``header_names`` is an array with the header of each field, and may differ by file. If a header is duplicated,
    the leftmost column is used. The ``carry`` columns of ``headers`` are passed through to the output.
    """
    positions = transform(
        header_names,
        lambda name: (array_position("column_names", name) - 1).cast("int"),
    )
    header_positions = headers.select(
        "source_file", "header_row_no", "lanes", *carry, positions.alias("positions")
    )
    field_cols = (
        get("cells", get("positions", index)).alias(field)
        for index, field in enumerate(fields)
    )
    return (
        attach_headers(df.filter(is_filled_row()), header_positions, ["source_file"])
        .filter(col("row_no") > col("header_row_no"))
        .select("source_file", "row_no", *carry, *field_cols)
    )


def describe_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return each sheet's header row number, normalised column names and data row count."""
    sheet_keys = ["source_file", "sheet_index", "sheet"]
    headers = hint_build_side(find_headers(sheet_rows, sheet_keys))
    flagged_rows = sheet_rows.select(
        *sheet_keys, "row_no", is_filled_row().alias("filled")
    )
    is_data_row = col("filled") & (col("row_no") > col("header_row_no"))
    return (
        attach_headers(flagged_rows, headers, sheet_keys)
        .groupBy(*sheet_keys, "header_row_no", "column_names")
        .agg(count_if(is_data_row).alias("data_rows"))
    )


def override_cells(
    df: DataFrame, overrides: Mapping[int, Mapping[int, str | None]], where: Column
) -> DataFrame:
    """Overwrite cells in rows matching ``where``. ``overrides`` is keyed by row number, then 0-based column index."""
    cells = col("cells")
    updated_cells = cells
    for row_no, values in overrides.items():
        width = max(values) + 1
        head = array(
            *(
                lit(values[index]) if index in values else get(cells, index)
                for index in range(width)
            )
        )
        tail = F.slice(cells, width + 1, array_size(cells))
        updated_cells = when(
            where & (col("row_no") == row_no), concat(head, tail)
        ).otherwise(updated_cells)
    return df.withColumn("cells", updated_cells)
