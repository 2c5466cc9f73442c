"""Write a DataFrame as xlsx workbooks. Spark numbers the rows and renders the XML; Python workers only zip it."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from math import ceil
from operator import itemgetter
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    format_string,
    isnull,
    least,
    left,
    lit,
    ltrim,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, StructField

from groundtime.operators.joins import lookup_join
from groundtime.operators.ordered import chunk_by_range, add_row_index
from groundtime.runtime.folders import Folder
from groundtime.runtime.scratch import materialize
from groundtime.runtime.workers import open_location, ship_package
from groundtime.sources.xlsx import column_letters, write_workbook

# A sheet is limited to 1,048,576 rows, including the header.
MOST_DATA_ROWS = 1_048_575
# Cell length limit in spreadsheet applications. The file format itself has no limit.
MOST_CELL_CHARACTERS = 32_767

_ONLY_SHEET = "Sheet1"
_BYTES_PER_TASK = 32 << 20
# A workbook with at least this much XML gets a dedicated partition.
_LARGE_WORKBOOK_BYTES = 2 << 20
_MARKUP_BYTES_PER_CELL = 40
# Excel serial dates count from the epoch, but are ambiguous before 1900-03-01.
_EPOCH = "1899-12-30"
_FIRST_SAFE_DAY = "1900-03-01"
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def _cell_xml(field: StructField, letters: str, row_number: Column) -> Column:
    """Render a typed cell in row ``row_number`` as XML, or null if the value is null or empty."""
    value = col(field.name)

    def render_cell(opening: str, content: Column, closing: str = "</v></c>") -> Column:
        return concat(
            lit(f'<c r="{letters}'),
            row_number,
            lit(f'"{opening}'),
            content.cast("string"),
            lit(closing),
        )

    def render_text_cell(text: Column) -> Column:
        return render_cell(
            ' t="inlineStr"><is><t xml:space="preserve">', text, "</t></is></c>"
        )

    if isinstance(field.dataType, BooleanType):
        return render_cell(' t="b"><v>', value.cast("int"))
    if isinstance(field.dataType, NumericType):
        return render_cell("><v>", value)
    if isinstance(field.dataType, DateType):
        serial_date_cell = render_cell(' s="1"><v>', datediff(value, lit(_EPOCH)))
        return when(value >= _FIRST_SAFE_DAY, serial_date_cell).otherwise(
            render_text_cell(value)
        )
    escaped = value
    for character, entity in _XML_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return when(octet_length(value) > 0, render_text_cell(escaped))


def _header_xml(columns: Sequence[str]) -> str:
    cells = (
        f'<c r="{column_letters(index)}1" t="inlineStr"><is><t>{escape(name)}</t></is></c>'
        for index, name in enumerate(columns)
    )
    return f'<row r="1">{"".join(cells)}</row>'


@dataclass(frozen=True)
class WorkbookLayout:
    """Defines how rows are grouped into workbooks and sheets.

    Attributes:
        groups: The grouping columns. Each workbook contains rows from a single group.
        path: The workbook path relative to the output folder, built from the grouping columns and zero-based ``part``.
        sheets: A group's sheet names, in tab order. Each row's ``sheet`` value must be one of them.
    """

    groups: Sequence[str]
    path: Column
    sheets: Column


def _file_name(group_cols: Sequence[str]) -> Column:
    """Build ``SKERRY-AIR_2023-03-01_<hash>_00000.xlsx``. The hash disambiguates non-ASCII or truncated values."""
    labels = (
        left(regexp_replace(col(name).cast("string"), "[^A-Za-z0-9]+", "-"), lit(32))
        for name in group_cols
    )
    digest = left(sha2(to_json(struct(*group_cols)), 256), lit(16))
    return ltrim(
        concat_ws("_", *labels, digest, format_string("%05d.xlsx", "part")), lit("-_")
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    """Write rows presorted by file, sheet and row number. Each file has a temporary name until it is complete."""
    file_system, base_path = open_location(location)
    records = (
        record
        for batch in batches
        for record in zip(
            *(batch[name].to_pylist() for name in ("_file", "sheet", "_xml")),
            batch["_group"],
        )
    )
    for name, file_records in groupby(records, itemgetter(0)):
        first_record = next(file_records)
        folder = posixpath.dirname(f"{base_path}/{name}")
        sheets = groupby(chain([first_record], file_records), itemgetter(1))
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path) as stream:
            write_workbook(
                stream, ((sheet, map(itemgetter(2), rows)) for sheet, rows in sheets)
            )
            size = stream.tell()
        file_system.move(temp_path, f"{base_path}/{name}")
        yield pa.record_batch(
            {
                "source_file": [name],
                "size_bytes": [size],
                "group": pa.array([first_record[3]]),
            }
        )


def _with_part_number(
    df: DataFrame,
    sheet_sizes: DataFrame,
    sheet: Sequence[str],
    order: Sequence[str],
    rows_per_sheet: int,
) -> DataFrame:
    """Add the ``part`` column. Only sheets that exceed ``rows_per_sheet`` need to be sorted."""
    oversized_sheets = sheet_sizes.filter(col("count") > rows_per_sheet).select(*sheet)
    first_part = lit(0).cast("long")
    if oversized_sheets.isEmpty():
        return df.withColumn("part", first_part)
    single_part, multi_part = (
        lookup_join(df, oversized_sheets, sheet, how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    indexed = add_row_index(
        chunk_by_range(multi_part, sheet, order), sheet, order, "_position"
    )
    with_part = indexed.withColumn(
        "part", floor(col("_position") / rows_per_sheet)
    ).drop("_position")
    return single_part.withColumn("part", first_part).unionByName(with_part)


def _repartition_by_workbook(
    df: DataFrame, workbooks: DataFrame, workbook_keys: Sequence[str]
) -> DataFrame:
    """Repartition by workbook, adding the partition ID as ``_task``. ``workbooks`` has size estimates in ``_bytes``.

    Small workbooks are hash-partitioned. Each large workbook gets a dedicated partition to avoid skew.
    """
    is_large = col("_bytes") >= _LARGE_WORKBOOK_BYTES
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_dedicated, shared_bytes = workbooks.agg(
        count_if(is_large), F.sum(when(~is_large, col("_bytes")))
    ).first()
    num_shared = cores * max(ceil((shared_bytes or 0) / _BYTES_PER_TASK / cores), 1)
    partition_id = num_dedicated + pmod(
        F.hash(lit(0), *workbook_keys[:-1]).cast("long") + col(workbook_keys[-1]),
        lit(num_shared),
    )
    if num_dedicated:
        size_rank = (
            F.row_number().over(Window.orderBy(desc("_bytes"), *workbook_keys)) - 1
        )
        large_workbooks = materialize(
            workbooks.filter(is_large).select(*workbook_keys, size_rank.alias("_task"))
        )
        df = lookup_join(df, large_workbooks, workbook_keys, nulls_match=True)
        partition_id = coalesce("_task", partition_id)
    return df.withColumn("_task", partition_id.cast("int")).repartitionById(
        num_dedicated + num_shared, "_task"
    )


def write_grouped_workbooks(
    df: DataFrame,
    folder: str,
    columns: Sequence[str],
    layout: WorkbookLayout,
    order: Sequence[str],
    rows_per_sheet: int = MOST_DATA_ROWS,
    required_workbooks: DataFrame | None = None,
) -> DataFrame:
    """Write ``columns`` to as few workbooks per group as possible, sorting each sheet ascending by ``order``.

    Every workbook contains all of its group's sheets, each with a header. ``required_workbooks`` lists the group and
    ``part`` of workbooks to write even if they have no rows. The workbooks of a large group are written by separate
    tasks, and task retries are idempotent. Returns each file's path, size and group.
    """
    group_cols = list(layout.groups)
    output_folder = Folder(df.sparkSession, folder)
    output_folder.make()
    sheet_keys = [*group_cols, "sheet"]
    workbook_keys = [*group_cols, "part"]
    df = materialize(df.select(*dict.fromkeys([*sheet_keys, *columns, *order])))
    row_text = concat_ws("", *(col(name).cast("string") for name in columns))
    row_bytes = avg(octet_length(row_text)) + _MARKUP_BYTES_PER_CELL * len(columns)
    sheet_sizes = materialize(
        df.groupBy(sheet_keys).agg(
            count("*").alias("count"), row_bytes.alias("_row_bytes")
        )
    )
    part_numbers = explode(
        sequence(lit(0), floor((col("count") - 1) / rows_per_sheet))
    ).alias("part")
    rows_in_part = least(
        col("count") - col("part") * rows_per_sheet, lit(rows_per_sheet)
    )
    workbooks = sheet_sizes.select("*", part_numbers).select(
        *workbook_keys, (rows_in_part * col("_row_bytes")).alias("_bytes")
    )
    if required_workbooks is not None:
        workbooks = workbooks.unionByName(
            required_workbooks.select(*workbook_keys, lit(0).alias("_bytes"))
        )
    workbooks = materialize(
        workbooks.groupBy(workbook_keys).agg(F.sum("_bytes").alias("_bytes"))
    )
    header_rows = workbooks.select(
        *workbook_keys, explode(layout.sheets).alias("sheet")
    )

    data_rows = _with_part_number(
        df, sheet_sizes, sheet_keys, order, rows_per_sheet
    ).withColumn("_is_data", lit(True))
    all_rows = data_rows.unionByName(header_rows, allowMissingColumns=True)
    sheet_window = Window.partitionBy("_task", *workbook_keys, "_tab").orderBy(
        "_is_data", *order
    )
    is_header = isnull("_is_data")
    row_number = col("_line")
    cells = (
        _cell_xml(df.schema[name], column_letters(index), row_number)
        for index, name in enumerate(columns)
    )
    row_xml = concat_ws(
        "", lit('<row r="'), row_number, lit('">'), *cells, lit("</row>")
    )
    rendered = (
        _repartition_by_workbook(all_rows, workbooks, workbook_keys)
        .withColumn("_tab", array_position(layout.sheets, col("sheet")))
        .withColumn("_line", F.row_number().over(sheet_window).cast("string"))
        .withColumn("_file", layout.path)
        .select(
            "_file",
            "sheet",
            when(is_header, struct(*group_cols)).alias("_group"),
            when(is_header, _header_xml(columns)).otherwise(row_xml).alias("_xml"),
        )
    )
    group_type = rendered.schema["_group"].dataType.simpleString()
    ship_package(rendered.sparkSession)
    write_partition = partial(_write_partition, location=output_folder.location)
    written_files = rendered.mapInArrow(
        write_partition, f"source_file string, size_bytes long, group {group_type}"
    )
    return materialize(written_files.select("source_file", "size_bytes", "group.*"))


def write_workbooks(
    df: DataFrame,
    folder: str,
    columns: Sequence[str],
    group_cols: Sequence[str],
    order: Sequence[str],
    rows_per_workbook: int = MOST_DATA_ROWS,
) -> DataFrame:
    """Write single-sheet workbooks named by group. ``folder`` must be empty. See ``write_grouped_workbooks``."""
    if Folder(df.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty.")
    layout = WorkbookLayout(group_cols, _file_name(group_cols), array(lit(_ONLY_SHEET)))
    with_sheet = df.withColumn("sheet", lit(_ONLY_SHEET))
    return write_grouped_workbooks(
        with_sheet, folder, columns, layout, order, rows_per_workbook
    )
