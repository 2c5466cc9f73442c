"""Flatten stored events into the analyst review sheet and cast edited cells back to their declared types."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from groundtime.functions.numbers import plain_number
from groundtime.functions.text import non_blank, parse_flag, plain_text, trimmed
from groundtime.functions.timing import parse_date
from groundtime.operators.changes import filter_by_parents
from groundtime.operators.joins import fan_out_join, lookup_join
from groundtime.operators.shaping import (
    prefix_child_columns,
    flatten,
    move_columns_after,
)
from groundtime.schemas import (
    CHILD_COLUMNS,
    DATE,
    EVENT_FIELDS,
    BOOLEAN,
    DOUBLE,
    REVIEW_FIELDS,
    RICH_TEXT_FIELDS,
    SCHEMAS,
    SHEET_COLUMNS,
)
from groundtime.sources.tables import Tables, make_table_reader

EARLIEST = date(2000, 1, 1)
LATEST = date(9999, 12, 31)

# Composite key that uniquely identifies a sheet row.
LINE_KEY = ["event_id", "removal_id", "root_link_id", "fail_link_id"]

_ARRAY_COLUMNS = ("fail_codes", "root_codes", "suppliers", "removed_numbers")


def filter_events_by_month(events: DataFrame, start: date, end: date) -> DataFrame:
    """Return the events whose reference month is between ``start`` and ``end``, inclusive."""
    return events.filter(col("reference_month").between(start, end))


def join_links_to_codes(links: DataFrame, codes: DataFrame, relation: str) -> DataFrame:
    """Add each link's code fields as ``<relation>__*`` columns, which are null if the code has no match."""
    code_id = f"{relation}_id"
    nested_codes = codes.select(code_id, struct(*codes.columns).alias(relation))
    return flatten(
        lookup_join(links, nested_codes, [code_id], spread_nulls_by=["link_id"]).drop(
            code_id
        )
    )


def sheet_lines(
    tables: Tables,
    start: date = EARLIEST,
    end: date = LATEST,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Return one sheet row per combination of an event's fail codes, root codes and removals.

    The 50 sheet columns come first, followed by ``reference_month`` and the child ids that identify the row.
    Markup is stripped and events are sorted by ``order`` before the fan-out join. If a month range is given,
    only the children of events in that range are joined.
    """
    fields = (
        plain_text(name).alias(name) if name in RICH_TEXT_FIELDS else name
        for name in REVIEW_FIELDS
    )
    events = filter_events_by_month(tables("downtime_events"), start, end).select(
        *fields, "reference_month"
    )

    def read_children_in_range(name: str) -> DataFrame:
        is_full_range = (start, end) == (EARLIEST, LATEST)
        return (
            tables(name)
            if is_full_range
            else tables(name).join(events, "event_id", "left_semi")
        )

    fail_links = join_links_to_codes(
        read_children_in_range("event_fail_codes"), tables("fail_codes"), "fail_code"
    )
    root_links = join_links_to_codes(
        read_children_in_range("event_root_codes"), tables("root_codes"), "root_code"
    )
    children = {
        "fail_link_id": fail_links.withColumnRenamed("link_id", "fail_link_id"),
        "root_link_id": root_links.withColumnRenamed("link_id", "root_link_id"),
        "removal_id": prefix_child_columns(
            read_children_in_range("part_removals"),
            "removal",
            keep=["event_id", "removal_id"],
        ),
    }
    projected_children = {
        child_id: child.select("event_id", child_id, *columns)
        for (child_id, child), columns in zip(children.items(), CHILD_COLUMNS.values())
    }
    sheet_rows = fan_out_join(events, "event_id", projected_children, order=order)
    for anchor, columns in CHILD_COLUMNS.items():
        sheet_rows = move_columns_after(sheet_rows, anchor, list(columns))
    return sheet_rows


def format_cells(sheet_rows: DataFrame) -> DataFrame:
    """Format sheet cells as strings: dates as ``yyyy-MM-dd`` and booleans as ``True`` or ``False``."""
    dates = {
        name: col(name).cast("string")
        for name, data_type in SHEET_COLUMNS.items()
        if data_type == DATE
    }
    flags = {
        name: when(col(name), "True").when(~col(name), "False")
        for name, data_type in SHEET_COLUMNS.items()
        if data_type == BOOLEAN
    }
    return sheet_rows.withColumns(dates | flags)


def cast_cell(name: str) -> Column:
    """Cast a cell to the type of its sheet column or event field.

    Blank text and unparseable dates or numbers become null. A blank flag becomes false.
    """
    data_type = SHEET_COLUMNS.get(name) or EVENT_FIELDS[name]
    if data_type in (DATE, DOUBLE):
        return (parse_date if data_type == DATE else plain_number)(trimmed(name))
    return (parse_flag if data_type == BOOLEAN else non_blank)(col(name))


def cast_sheet_columns(
    review_rows: DataFrame, columns: Collection[str] = SHEET_COLUMNS.keys()
) -> DataFrame:
    """Cast the given ``columns`` of uploaded rows to their declared types without trimming text or rejecting rows."""
    return review_rows.withColumns(
        {name: cast_cell(name) for name in review_rows.columns if name in columns}
    )


def with_child_names(events: DataFrame, tables: Tables) -> DataFrame:
    """Add the sorted distinct names of each event's codes, suppliers and removed parts, and count its removals."""
    fail_codes = tables("event_fail_codes").join(tables("fail_codes"), "fail_code_id")
    root_codes = tables("event_root_codes").join(tables("root_codes"), "root_code_id")
    name = col("name")
    failures = fail_codes.select("event_id", name.alias("fail_codes"))
    causes = root_codes.select(
        "event_id", name.alias("root_codes"), col("supplier.name").alias("suppliers")
    )
    removals = tables("part_removals").select(
        "event_id", name.alias("removed_numbers"), lit(1).alias("removals")
    )
    children = failures.unionByName(causes, allowMissingColumns=True).unionByName(
        removals, allowMissingColumns=True
    )
    aggregated = (
        filter_by_parents(children, events, "event_id")
        .groupBy("event_id")
        .agg(
            *(sort_array(collect_set(name)).alias(name) for name in _ARRAY_COLUMNS),
            count("removals").alias("removals"),
        )
    )
    defaults = {**dict.fromkeys(_ARRAY_COLUMNS, array()), "removals": lit(0)}
    return events.join(aggregated, "event_id", "left").withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def typed_review_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded review rows and cast their date and boolean columns."""
    review_rows = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    return cast_sheet_columns(review_rows)


def flatten_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return root-code links with their nested code and supplier flattened into columns, excluding store metadata."""
    root_links = spark.read.schema(SCHEMAS["event_root_codes"]).parquet(
        f"{data_dir}/event_root_codes.parquet"
    )
    root_codes = spark.read.schema(SCHEMAS["root_codes"]).parquet(
        f"{data_dir}/root_codes.parquet"
    )
    return join_links_to_codes(root_links, root_codes, "root_code")


def event_dossiers(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 1, 1),
    end: date = date(2023, 12, 31),
) -> DataFrame:
    """Return one row per event in the date range, with its codes, suppliers and removed parts as arrays."""
    tables = make_table_reader(spark, data_dir)
    events = filter_events_by_month(tables("downtime_events"), start, end)
    event_summaries = events.select(
        "event_id", "airline", "registration", "reference_month", "start_date"
    )
    return with_child_names(event_summaries, tables)
