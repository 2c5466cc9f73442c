"""Tests for decoding and writing xlsx files and listing the drop zone."""

import html
import io
import random
import re
import zipfile
from datetime import date, datetime, timedelta
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, input_file_name

from groundtime.plans.export import export_review_workbooks, find_oversized_cells
from groundtime.sources.dropzone import list_files
from groundtime.sources.queries import workbook_scan
from groundtime.sources.tables import make_table_reader
from groundtime.sources.workbook_sink import write_workbooks
from groundtime.sources.workbooks import decode_workbooks, read_workbooks
from groundtime.sources.xlsx import (
    WorkbookSplit,
    Workbook,
    column_index,
    column_letters,
)
from tests.builders import (
    event,
    put_file,
    make_raw_workbook,
    table,
    make_text_workbook,
    write_tables,
)
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("number_format", "stored", "shown"),
    [
        (0, "1200.0", "1200.0"),
        (2, "1.5E-3", "1.5E-3"),
        (14, "45000", "2023-03-15 00:00:00"),
        (22, "45000.999999", "2023-03-16 00:00:00"),
        (22, "1.1041666667", "1900-01-01 02:30:00"),
        (14, "61", "1900-03-01 00:00:00"),
        (14, "1e300", "1e300"),
        (14, "soon", "soon"),
        (r"dd/mm/yyyy\ hh:mm", "45000.5", "2023-03-15 12:00:00"),
        ("[$-409]mmm", "45000", "2023-03-15 00:00:00"),
        (21, "0.2951388889", "7:05:00"),
        (46, "5.25", "126:00:00"),
        ("[mm]", "0.5", "12:00:00"),
        ("h:mm AM/PM", "0.75", "18:00:00"),
        ('[Red]0.0 "days"', "2.5", "2.5"),
    ],
)
def test_decodes_numeric_cells_by_number_format(number_format, stored, shown):
    content = make_raw_workbook(
        {"S": f'<row r="1"><c r="A1" s="0"><v>{stored}</v></c></row>'},
        formats=[number_format],
    )
    assert list(Workbook(content).rows()) == [(0, 1, "S", [shown])]


def test_supports_1904_date_system():
    content = make_raw_workbook(
        {"S": "<row><c><v>1</v></c></row>"},
        formats=[14],
        properties='<workbookPr date1904="1"/>',
    )
    assert list(Workbook(content).rows()) == [(0, 1, "S", ["1904-01-02 00:00:00"])]


def test_decodes_all_cell_types():
    shared_strings = "<si><t>plain</t></si><si><r><rPr><b/></rPr><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = (
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" t="b"><v>0</v></c><c r="D2" t="str"><f>X()</f><v>tbd</v></c>'
        '<c r="E2" t="e"><v>#N/A</v></c><c r="F2" t="inlineStr"><is><t>a_x000D_b</t></is></c><c r="Z2" s="0"/></row>'
        '<row r="3"><c r="A3"><f>X()</f></c></row><row r="9"><c r="B9" t="inlineStr"><is><t> </t></is></c></row>'
    )
    assert list(
        Workbook(make_raw_workbook({"S": rows_xml}, shared_strings)).rows()
    ) == [
        (0, 2, "S", ["bold", None, "False", "tbd", "#N/A", "a\rb"]),
        (0, 9, "S", [None, " "]),
    ]


@pytest.mark.parametrize(
    "opening",
    ['<row r="{}" spans="1:2">', '<row spans="1:2" r="{}">', "<row>", "<row/><row>"],
)
def test_workbook_splits_cover_all_rows_evenly(opening):
    rows_xml = "".join(
        f"{opening.format(3 * n + 1)}<c><v>{n}</v></c><c><v>7</v></c></row>"
        for n in range(5_000)
    )
    workbook = Workbook(
        make_raw_workbook(
            {
                "S": rows_xml,
                "T": '<row r="1"/><row r="2"><c><v><![CDATA[</row>]]></v></c></row>',
            }
        )
    )
    splits = [list(workbook.rows(share=WorkbookSplit(index, 5))) for index in range(5)]
    assert sorted(sum(splits, [])) == list(workbook.rows())
    assert all(len(split) == pytest.approx(1_000, abs=2) for split in splits)


def test_large_workbook_is_decoded_by_multiple_tasks(spark):
    rng = random.Random(5)
    cells = [[rng.randbytes(400).hex()] for _ in range(12_000)]
    files_df = spark.createDataFrame(
        [("large", make_text_workbook(S=cells))], "source_file string, content binary"
    )
    rows_df = decode_workbooks(files_df).sheet_rows
    assert [row.cells for row in rows_df.orderBy("row_no").collect()] == cells
    assert rows_df.select(input_file_name()).distinct().count() == 3


@given(st.integers(0, 16_383))
def test_column_letters_and_index_round_trip(index):
    assert column_index(column_letters(index)) == index


def test_corrupt_files_are_reported_and_yield_no_rows(spark):
    valid_content = make_text_workbook(First=[["a"]], Second=[["b"]], Third=[["c"]])
    # Synthetic corrupt files.
    corrupt_files = {
        "empty": b"",
        "note": b"not a workbook",
        "cut": valid_content[:-40],
        "second sheet broken": make_raw_workbook(
            {"A": "<row><c><v>1</v></c></row>", "Third": "<row><c>"}
        ),
    }
    files_df = spark.createDataFrame(
        [*corrupt_files.items(), ("good", valid_content), ("rows", None)],
        "source_file string, content binary",
    )
    decoded = decode_workbooks(files_df, sheets=[0, "Third"])
    assert collect_sorted_rows(decoded.sheet_rows) == [
        ("good", 0, 1, "First", ["a"]),
        ("good", 2, 1, "Third", ["c"]),
    ]
    assert {row.source_file for row in decoded.unreadable.collect()} == set(
        corrupt_files
    )


def test_written_workbooks_round_trip_and_use_fewest_files(
    spark, tmp_path, as_if_large
):
    texts = [
        '<b>&amp; "x"',
        " a\r\nb\t",
        "Проверка 🔧",
        "\x00\x1f",
        "_x000D_",
        "_x000D\x01",
        "x" * 50_000,
    ]
    rows = [
        (group, n, text, date(1890 + 5 * n, 1, 2), n > 2)
        for group in ("A/B", None, "")
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows[::-1], "g string, n int, t string, d date, f boolean"
    )
    output_dir = tmp_path / "out put"
    files_df = write_workbooks(
        df, str(output_dir), ["n", "t", "d", "f"], ["g"], ["n"], rows_per_workbook=3
    )

    assert collect_sorted_rows(files_df.groupBy("g").count()) == [
        ("", 3),
        ("A/B", 3),
        (None, 3),
    ]
    assert sorted(path.name for path in output_dir.iterdir()) == sorted(
        row.source_file for row in files_df.collect()
    )
    group_files_df = files_df.filter(col("g") == "A/B")
    sheet_rows = (
        read_workbooks(str(output_dir), group_files_df)
        .sheet_rows.orderBy("source_file", "row_no")
        .collect()
    )
    assert [row.cells for row in sheet_rows if row.row_no == 1] == [
        ["n", "t", "d", "f"]
    ] * 3
    data_rows = [row.cells for row in sheet_rows if row.row_no > 1]
    assert [[n, t, d[:10], f] for n, t, d, f in data_rows] == [
        list(map(str, row[1:])) for row in rows[: len(texts)]
    ]
    with zipfile.ZipFile(
        io.BytesIO(next(output_dir.iterdir()).read_bytes())
    ) as package:
        assert all(
            len(ElementTree.fromstring(package.read(name)))
            for name in package.namelist()
        )


def test_list_files_recursively_finds_empty_hidden_and_special_character_files(
    spark, tmp_path
):
    sizes = {
        "top.xlsx": 1,
        "a/b/empty.xlsx": 0,
        "a/b/c/d/in month.xlsx": 2,
        "a/b/c/d/_old/ø @ [1] %20: x.xlsx": 3,
    }
    for name, size in sizes.items():
        put_file(tmp_path / "2020" / "1", name, b"x" * size)
    assert (
        dict(
            collect_sorted_rows(
                list_files(spark, f"{tmp_path}/2020/1/"), "source_file", "size_bytes"
            )
        )
        == sizes
    )
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{tmp_path}/mistyped")


def parse_rows_with_regex(content):
    """Parse rows with regexes as an independent reference, covering the seven cell styles in delivered workbooks."""
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}

    def extract_text(xml):
        return html.unescape("".join(re.findall("<[tv](?: [^>]*)?>([^<]*)", xml)))

    def decode_cell(attributes, xml):
        value = extract_text(xml)
        if 't="s"' in attributes:
            return extract_text(
                parts["xl/sharedStrings.xml"].split("<si>")[int(value) + 1]
            )
        if 't="b"' in attributes:
            return str(value == "1")
        if re.search('s="[123]"', attributes):
            return str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86_400))
            )
        if re.search('s="[45]"', attributes):
            minutes, seconds = divmod(round(float(value) * 86_400), 60)
            return f"{minutes // 60}:{minutes % 60:02}:{seconds:02}"
        return value

    rel_targets = dict(
        re.findall('Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    for index, (name, rel_id) in enumerate(
        re.findall('<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"])
    ):
        for row_no, xml in re.findall(
            r'(?s)<row r="(\d+)">(.*?)</row>', parts[f"xl/{rel_targets[rel_id]}"]
        ):
            cell_matches = re.findall(r'(?s)<c r="([A-Z])\d+"([^>/]*)>(.*?)</c>', xml)
            if cells := {
                ord(letter) - ord("A"): decode_cell(*cell)
                for letter, *cell in cell_matches
            }:
                yield index, int(row_no), html.unescape(name), [
                    cells.get(n) for n in range(max(cells) + 1)
                ]


def test_workbook_scan_matches_regex_reference(spark, small_dir):
    expected = [
        (file["source_file"], *row)
        for file in pq.read_table(f"{small_dir}/drop_files.parquet").to_pylist()
        if zipfile.is_zipfile(io.BytesIO(file["content"] or b""))
        for row in parse_rows_with_regex(file["content"])
    ]
    assert expected
    assert_same_rows(workbook_scan(spark, small_dir).collect(), expected)


def test_out_of_range_row_number_rejects_only_its_file(spark):
    # The second workbook is intentionally corrupt.
    xml_by_file = {
        name: f'<row r="{row_no}"><c><v>1</v></c></row>'
        for name, row_no in (("good", 7), ("bad", 10**20))
    }
    files = [
        {"source_file": name, "content": make_raw_workbook({"OOS": xml})}
        for name, xml in xml_by_file.items()
    ]
    sheet_rows_df, unreadable_df = decode_workbooks(table(spark, "drop_files", files))
    assert collect_sorted_rows(sheet_rows_df, "source_file", "row_no") == [("good", 7)]
    assert collect_sorted_rows(unreadable_df, "source_file") == [("bad",)]


def test_long_non_latin_airline_names_get_separate_workbooks_and_oversized_cells_are_reported(
    spark, tmp_path
):
    airlines = ["Я" * 200, "Я" * 199 + "ю", "a/" * 200, None]
    events = [
        event(str(n), airline=name, header="x" * (32_766 + n))
        for n, name in enumerate(airlines)
    ]
    data_dir = write_tables(tmp_path, downtime_events=events)
    summary_df = export_review_workbooks(spark, data_dir)
    assert {
        row.airline: row.data_rows for row in summary_df.collect()
    } == dict.fromkeys(airlines, 1)
    assert collect_sorted_rows(
        find_oversized_cells(make_table_reader(spark, data_dir))
    ) == [("2", "header", 32_768), ("3", "header", 32_769)]
