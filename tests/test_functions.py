"""Example-based tests for the column expressions."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import array, col, explode, lit

from groundtime.functions import identifiers, numbers, paths, records, text, timing

EXAMPLES = {
    "trimmed": (
        text.trimmed,
        {" \t a b\r\n": "a b", "x": "x", "\u3000 ": None, "": None, "\x1fa": "\x1fa"},
    ),
    "non_blank": (text.non_blank, {" a ": " a ", "\n": None}),
    "rich_text": (
        text.rich_text,
        {"a\r\nb": "a<br />b", "🔧" * 39_999 + "\nx": "🔧" * 39_999 + "<br />"},
    ),
    "plain_text": (
        text.plain_text,
        {
            "a<br />b <i>c</i><BR>": "a // b c // ",
            "a < b\nc > d &amp;": "a < b\nc > d &amp;",
            "<a\rb>x<<b>>": "x>",
            "None found": "None found",
            "<" * 200_000: "<" * 200_000,
            None: "",
        },
    ),
    "words": (
        text.words,
        {"No. 2 PUMP-pump, Målt": ["no", "pump", "pump", "m", "lt"], "12": []},
    ),
    "parse_flag": (
        text.parse_flag,
        {"Verdadeiro": True, "1": True, "yes": False, "True ": False, None: False},
    ),
    "split_problem_action": (
        lambda narrative: array(*text.split_problem_action(narrative)),
        {
            "PROB: leak ACTION: a ACTION: b": ["PROB: leak ", "ACTION: a ACTION: b"],
            "ACTION: a PROB: b": ["", "ACTION: a PROB: b"],
            "leak ACTION: a": ["leak ACTION: a"] * 2,
            None: [None, None],
        },
    ),
    "prefix_registration": (
        partial(identifiers.prefix_registration, country="PH"),
        {"NXA": "PH-NXA", "PH-NXA": "PH-NXA", "PHNXA": "PHNXA", "ph-nxa": "PH-ph-nxa"},
    ),
    "compact_registration": (
        identifiers.compact_registration,
        {"PH-N-A": "PHN-A", "PHNXA": None},
    ),
    "clean_station": (
        identifiers.clean_station,
        {"VCP-H": "VCP", "CGH": "CGH", "A-H-H": "A-H", "-H": None},
    ),
    "ata_key": (
        identifiers.ata_key,
        {" 005": "5", "30": "30", "00": "0", "0A": "0A", " ": None},
    ),
    "ata_two_digit": (
        identifiers.ata_two_digit,
        {"5.9": "05", "0321": "321", "0": "00", "-5": None, "5a": None},
    ),
    "canonical_id": (
        identifiers.canonical_id,
        {"1200.0": "1200", "1200": "1200", "12.50": "12.50", ".0": None},
    ),
    "positive_or_null": (
        identifiers.positive_or_null,
        {"007": "007", "00": None, "-1": None, "9" * 40: "9" * 40},
    ),
    "clean_code_name": (
        identifiers.clean_code_name,
        {" n/a ": None, "pump ": "PUMP", "0": None, "00": "00"},
    ),
    "scrub_part_number": (
        identifiers.scrub_part_number,
        {"N/A": None, "a_b\\": None, "AB-12": "AB-12", "a\n": "a\n"},
    ),
    "plain_number": (
        numbers.plain_number,
        {"-2.5": -2.5, "nan": None, "2d": None, "1e3": None, "5.": None},
    ),
    "parse_date": (
        timing.parse_date,
        {
            "03/02/2021 x": date(2021, 2, 3),
            "2021-2-3": date(2021, 2, 3),
            "29-02-2021": None,
            "3/2/21": None,
            "2021": None,
        },
    ),
    "parse_date_month_first": (
        partial(timing.parse_date, month_first=True),
        {
            "03/02/2021": date(2021, 3, 2),
            "2021/02/03": date(2021, 2, 3),
            "13/02/2021": None,
        },
    ),
    "combine_date_time": (
        lambda time_col: timing.combine_date_time(lit(date(2023, 3, 26)), time_col),
        {
            "2:30 LT": datetime(2023, 3, 26, 2, 30),
            "24:00": None,
            "noon": None,
            None: datetime(2023, 3, 26),
        },
    ),
    "duration_hours": (
        timing.duration_hours,
        {
            "2.5": 2.5,
            "02:30:59": 2.5,
            "26:30": 26.5,
            "1900-01-01 02:30:00": 26.5,
            "1900-02-01 00:00:00": 768,
            "tbd": None,
        },
    ),
    "month_spine": (
        lambda end_date: timing.month_spine(
            lit(date(2023, 12, 31)), end_date.cast("date")
        ),
        {"2024-01-01": [date(2023, 12, 1), date(2024, 1, 1)], "2023-11-30": None},
    ),
    "reference_month": (
        paths.reference_month,
        {
            "/in/4 - EMEA/X/2021/03/E2/f.xlsx": date(2021, 3, 1),
            "2021/03/007/13/2200/" + "9" * 30: date(2021, 7, 1),
            "X/2000/03/f.xlsx": None,
        },
    ),
    "route_by_path": (
        partial(paths.route_by_path, routes={"a": "AA", "b": "BB"}),
        {"BB/AA": "a", "BB": "b", "aa": None},
    ),
    "file_key": (paths.file_key, {"Ø\\ø@": "Ø/oa"}),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_column_expression_matches_examples(spark, name):
    function, examples = EXAMPLES[name]
    expected = {None: None} | examples
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("cell"))
    assert dict(input_df.select("cell", function(col("cell"))).collect()) == expected


def test_sparse_json_keeps_false_and_zero(spark):
    df = spark.createDataFrame(
        [("", False, 0, float("nan"), None)],
        "a string, b boolean, c int, d double, e date",
    )
    assert (
        df.select(records.to_sparse_json(df.schema)).first()[0] == '{"b":false,"c":0}'
    )


def test_record_ids_are_unique_per_key_and_version(spark):
    keys = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", None)],
        "x string, y string",
    )
    ids = keys.select(
        explode(
            array(
                *(
                    identifiers.generate_record_id("T", version, "x", "y")
                    for version in (1, 2)
                )
            )
        )
    )
    assert ids.distinct().count() == 8
