"""Builders for small test tables and workbooks. All names, numbers and text are synthetic."""

import io
import zipfile
from datetime import date, datetime
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from groundtime.schemas import SCHEMAS

INPUT_TABLES = (
    "drop_files",
    "sheet_rows",
    "run_ledger",
    "aircraft",
    "interruptions",
    "downtime_events",
    "fail_codes",
    "root_codes",
    "event_fail_codes",
    "event_root_codes",
    "part_removals",
    "review_rows",
)
MARCH = date(2023, 3, 1)
NOON = datetime(2023, 4, 1, 12)


def table(spark, name, rows):
    """Build a DataFrame from dicts using the named table's schema. Missing fields are null."""
    return spark.createDataFrame(
        [tuple(map(row.get, SCHEMAS[name].names)) for row in rows], SCHEMAS[name]
    )


def write_table(path, name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name])), path
    )


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def sheet(source_file, grid, name="OOS", index=0, first_row=1):
    """Build the ``sheet_rows`` records for one sheet."""
    return [
        {
            "source_file": source_file,
            "sheet": name,
            "sheet_index": index,
            "row_no": row_no,
            "cells": cells,
        }
        for row_no, cells in enumerate(grid, first_row)
    ]


def make_grid(layout, *records):
    """Build a grid in the given layout, with a header row followed by one row per record."""
    fields = {}
    for field, header in layout.columns.items():
        fields.setdefault(header, field)
    return [
        [header.upper() for header in fields],
        *([record.get(f) for f in fields.values()] for record in records),
    ]


def make_feed_path(feed, name="a", month="2023/03"):
    return f"drop/1 - NORTH/{feed.airline}/{month}/OOS_DATA-{name}.xlsx"


def make_drop_files(*paths):
    return [{"source_file": path, "delivered_at": NOON} for path in paths]


def event(event_id, **fields):
    return {
        "event_id": event_id,
        "name": f"DT-{event_id}",
        "chargeable": False,
        "reference_month": MARCH,
        **fields,
    }


def interruption(problem_id, feed, **fields):
    scope = {
        "record_type": "INTER",
        "market": "C",
        "project": "1902",
        "reference_month": MARCH,
    }
    return {"problem_id": problem_id, "airline_name": feed.airline, **scope, **fields}


def upload(source_file, *rows, at=NOON):
    return [
        {"source_file": source_file, "row_no": n, "uploaded_at": at, **row}
        for n, row in enumerate(rows, 2)
    ]


def make_raw_workbook(sheets, shared_strings="", formats=(), properties=""):
    """Build xlsx bytes from row XML keyed by sheet name. ``formats`` lists each style's number format id or code."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_rels_xml(targets):
        rels = (
            f'<Relationship Id="r{n}" Type="{rel_ns}/{kind}" Target="{uri}"/>'
            for n, (kind, uri) in enumerate(targets)
        )
        return f'<Relationships xmlns="urn:package">{"".join(rels)}</Relationships>'

    # Sheet files are numbered in reverse tab order, since readers must not infer the order from file names.
    sheet_paths = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    ids = [170 + n if isinstance(code, str) else code for n, code in enumerate(formats)]
    codes = "".join(
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(c)}/>'
        for n, c in zip(ids, formats)
        if n != c
    )
    styles = "".join(f'<xf numFmtId="{n}"/>' for n in ids)
    other_targets = [
        ("styles", "/xl/styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    parts = {
        "_rels/.rels": build_rels_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook {xmlns} xmlns:r="{rel_ns}">{properties}<sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            [("worksheet", path) for path in sheet_paths] + other_targets
        ),
        "xl/styles.xml": f"<styleSheet {xmlns}><numFmts>{codes}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f"<sst {xmlns}>{shared_strings}</sst>",
    }
    for path, rows in zip(sheet_paths, sheets.values()):
        parts[f"xl/{path}"] = (
            f"<worksheet {xmlns}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def make_text_workbook(**grids):
    """Build xlsx bytes with one sheet of text cells per grid."""

    def render_cell(text):
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return make_raw_workbook(
        {
            name: "".join(f"<row>{''.join(map(render_cell, r))}</row>" for r in g)
            for name, g in grids.items()
        }
    )


def put_file(root, source_file, content):
    path = root / source_file
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
