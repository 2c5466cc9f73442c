"""Validate delivered files against their feed's layout and bind cells to fields.

Column order varies between files of the same feed, so column positions are resolved once per file and
joined to its rows.
"""

import json
from collections.abc import Callable, Collection
from functools import reduce
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bool_or,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from groundtime.feeds.spec import Feed, Feeds, Layout, unchanged
from groundtime.functions.paths import reference_month
from groundtime.functions.text import trimmed
from groundtime.operators.sheets import (
    hint_build_side,
    bind_columns,
    find_headers,
    override_cells,
)
from groundtime.schemas import SCHEMAS
from groundtime.sources.xlsx import column_index

LayoutGetter = Callable[[Feed], Layout]

EVENTS_LAYOUT: LayoutGetter = attrgetter("events")
PILOT_REPORTS_LAYOUT: LayoutGetter = attrgetter("pilot_reports")


def _get_field_names(feeds: Feeds, get_layout: LayoutGetter) -> list[str]:
    return list(
        dict.fromkeys(name for feed in feeds for name in get_layout(feed).columns)
    )


def _string_array_literal(texts: tuple[str | None, ...]) -> Column:
    """Build an array literal with a single JVM call instead of one per element."""
    return from_json(lit(json.dumps(texts)), "array<string>")


def _on_layout_sheet(feeds: Feeds, get_layout: LayoutGetter) -> Column:
    def matches_feed_sheet(feed: Feed) -> Column:
        sheet = get_layout(feed).sheet
        sheet_matches = (
            col("sheet" if isinstance(sheet, str) else "sheet_index") == sheet
        )
        # The feed filter implies the path filter, but only the path filter supports predicate pushdown.
        return (
            sheet_matches
            & col("source_file").contains(feed.airline)
            & (col("feed") == feed.name)
        )

    return reduce(or_, map(matches_feed_sheet, feeds))


def _routed(sheet_rows: DataFrame, feeds: Feeds, get_layout: LayoutGetter) -> DataFrame:
    """Add the ``feed`` column and apply each layout's cell overrides."""
    df = sheet_rows.withColumn("feed", feeds.route())
    for feed in feeds.having(lambda feed: get_layout(feed).repairs):
        overrides = {
            row_no: {column_index(letters): value for letters, value in cells.items()}
            for row_no, cells in get_layout(feed).repairs.items()
        }
        df = override_cells(df, overrides, where=col("feed") == feed.name)
    return df


def _validate_headers(
    headers: DataFrame, feeds: Feeds, get_layout: LayoutGetter
) -> DataFrame:
    required_columns = feeds.choose(
        lambda feed: tuple(get_layout(feed).columns.values()), _string_array_literal
    )
    missing_columns = sort_array(array_except("required", "column_names"))
    reason = (
        when(~feeds.includes_row().eqNullSafe(True), "no_feed")
        .when(
            feeds.choose(lambda feed: get_layout(feed).needs_month)
            & isnull("reference_month"),
            "no_month",
        )
        .when(~col("has_sheet"), "no_sheet")
        .when(isnull("header_row_no"), "no_header")
        .when(array_size(missing_columns) > 0, "missing_column")
    )
    return (
        headers.withColumn("feed", feeds.route())
        .withColumns(
            {
                "reference_month": reference_month(col("source_file")),
                "required": required_columns,
            }
        )
        .withColumn("reason", reason)
        .withColumn(
            "missing_columns",
            when(col("reason") == "missing_column", missing_columns).otherwise(array()),
        )
    )


def inspect_files(
    sheet_rows: DataFrame, feeds: Feeds, get_layout: LayoutGetter = EVENTS_LAYOUT
) -> DataFrame:
    """Return one row per file with its feed, month, the header of the layout's sheet, and a rejection ``reason``.

    The reason is null for a valid file, otherwise the first of ``no_feed``, ``no_month``, ``no_sheet``,
    ``no_header`` and ``missing_column`` that applies.
    """
    is_layout_sheet = _on_layout_sheet(feeds, get_layout)
    df = _routed(sheet_rows, feeds, get_layout).withColumn(
        "cells", when(is_layout_sheet, col("cells"))
    )
    headers = find_headers(
        df, ["source_file"], bool_or(isnotnull("cells")).alias("has_sheet")
    )
    return _validate_headers(headers, feeds, get_layout)


def get_invalid_files(files: DataFrame) -> DataFrame:
    """Return the files from ``inspect_files`` that must be quarantined, each with its rejection reason."""
    return files.filter(isnotnull("reason")).select(SCHEMAS["quarantined_files"].names)


def bind_rows(
    sheet_rows: DataFrame,
    feeds: Feeds,
    get_layout: LayoutGetter = EVENTS_LAYOUT,
    trim: Collection[str] = (),
    files: DataFrame | None = None,
) -> DataFrame:
    """Return the data rows of valid files, with one column per field and the layouts' conversions applied.

    Fields listed in ``trim`` are trimmed, and are null if no feed supplies them. Pass the output of
    ``inspect_files`` as ``files`` to reuse an existing result or to process only a subset of the files.
    """
    fields = _get_field_names(feeds, get_layout)
    df = _routed(sheet_rows, feeds, get_layout).filter(
        _on_layout_sheet(feeds, get_layout)
    )
    df = df.select("source_file", "row_no", "cells")
    if files is None:
        detected_headers = hint_build_side(find_headers(df, ["source_file"]))
        files = _validate_headers(
            detected_headers.withColumn("has_sheet", lit(True)), feeds, get_layout
        )
    valid_files = files.filter(isnull("reason") & feeds.includes_row())
    header_names = feeds.choose(
        lambda feed: tuple(map(get_layout(feed).columns.get, fields)),
        _string_array_literal,
    )
    bound_df = bind_columns(
        df, valid_files, fields, header_names, carry=["feed", "reference_month"]
    )

    def convert_field(name: str) -> Column:
        cell = col(name)
        trimmed_cell = cell if name in trim else trimmed(cell)
        return feeds.choose(
            lambda feed: get_layout(feed).convert.get(name, unchanged),
            lambda convert: cell if convert is unchanged else convert(trimmed_cell),
        )

    fields_to_convert = dict.fromkeys(
        name for feed in feeds for name in get_layout(feed).convert
    )
    bound_df = bound_df.withColumns(
        {
            name: trimmed(name) if name in fields else lit(None).cast("string")
            for name in trim
        }
    )
    return bound_df.withColumns(
        {name: convert_field(name) for name in fields_to_convert}
    )


def passes_row_filter(feeds: Feeds, get_layout: LayoutGetter = EVENTS_LAYOUT) -> Column:
    """Return a predicate that checks whether a bound row passes its layout's ``keep`` filter."""
    return feeds.choose(
        lambda feed: get_layout(feed).keep,
        lambda predicate: predicate() if predicate else lit(True),
    )
