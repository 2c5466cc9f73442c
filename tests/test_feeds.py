"""Tests for feed normalisation and matching against hand-computed expected results."""

from dataclasses import replace
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    pandas_udf,
    sequence,
    spark_partition_id,
)

from groundtime.feeds.airlines import (
    AMBRA,
    BUILT_IN,
    CORALUX,
    FIRNHORN,
    POLDERIK,
    STEPPARA,
    VINDSKAR,
)
from groundtime.feeds.binding import inspect_files, get_invalid_files
from groundtime.feeds.canonical import build_enriched_events, build_loadable_events
from groundtime.feeds.events import event_rows
from groundtime.feeds.interruptions import filter_in_scope
from groundtime.feeds.matching import match_interruptions
from groundtime.feeds.spec import Feed, Feeds, Layout
from tests.builders import make_grid, interruption, make_feed_path, sheet, table
from tests.compare import collect_sorted_rows


def make_event_sheet(spark, feed, *records):
    return table(
        spark,
        "sheet_rows",
        sheet(make_feed_path(feed), make_grid(feed.events, *records)),
    )


def make_in_scope_interruptions(spark, *interruptions):
    return filter_in_scope(table(spark, "interruptions", interruptions))


def test_invalid_files_report_first_failure_reason(spark):
    (header,) = make_grid(AMBRA.events)
    rows = [
        *sheet("drop/Ambra Linhas/OOS_DATA-1.xlsx", [header]),
        *sheet(make_feed_path(AMBRA, month="2023"), [header], name="oos"),
        *sheet(make_feed_path(AMBRA, "tab"), [header], name="oos"),
        *sheet(
            make_feed_path(AMBRA, "banner"), [["Title"], ["Unnamed: 1"] * 9, header[:4]]
        ),
        *sheet(make_feed_path(AMBRA, "short"), [header[2:]]),
        *sheet(
            make_feed_path(AMBRA, "fine"), [["Title"], [], ["extra", *header[::-1]]]
        ),
    ]
    invalid_df = get_invalid_files(
        inspect_files(table(spark, "sheet_rows", rows), BUILT_IN)
    )
    other_failures = [
        (reason, []) for reason in ("no_feed", "no_header", "no_month", "no_sheet")
    ]
    assert collect_sorted_rows(invalid_df, "reason", "missing_columns") == [
        ("missing_column", ["ac", "inicio"]),
        *other_failures,
    ]


def test_row_blocks_for_same_aircraft_remain_separate_events(spark):
    sheet_rows_df = make_event_sheet(
        spark,
        STEPPARA,
        {"category": "Other", "share": "9", "comment": "Above any block."},
        {
            "registration": "P4-AAA",
            "category": "Parts unavailability",
            "share": "0.75",
            "comment": "Pump ordered.",
        },
        {
            "registration": " ",
            "category": "Other",
            "share": "0.25",
            "comment": "Hangar wait.",
        },
        {"registration": "P4-AAA", "category": "Parts unavailability"},
        {},
        {"category": " other", "share": "100", "comment": "Weather."},
    )
    events_df = build_enriched_events(
        sheet_rows_df,
        None,
        BUILT_IN.only("steppara"),
        inspect_files(sheet_rows_df, BUILT_IN),
    )
    assert collect_sorted_rows(
        events_df, "row_no", "pct_parts", "pct_other", "pct_customer", "comments"
    ) == [
        (3, 75, 25, None, "Pump ordered.Hangar wait."),
        (5, 0, 100, None, "Weather."),
    ]


def test_large_sheet_is_distributed_across_partitions(spark, as_if_large):
    header, row = make_grid(AMBRA.events, {"registration": "XA-AAA"})
    data_rows_df = spark.range(2, 100_000).select(
        lit(make_feed_path(AMBRA)), lit("OOS"), lit(0), "id", lit(row)
    )
    events_df = event_rows(
        table(spark, "sheet_rows", sheet(make_feed_path(AMBRA), [header])).union(
            data_rows_df
        )
    )
    partition_sizes = [
        count for _, count in events_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 99_998 and max(partition_sizes) < 35_000


def test_pair_matching_both_rules_is_deduplicated(spark):
    fields = {
        "registration": "AAA",
        "start_date": "2023/3/5",
        "start_time": "bad",
        "ata_chapter": "05",
    }
    events_df = event_rows(
        make_event_sheet(
            spark, FIRNHORN, {**fields, "log_number": "1200.0"}, {"registration": "BBB"}
        )
    )
    join_key = {
        "registration": " HB-AAA",
        "event_date": date(2023, 3, 5),
        "ata_chapter": "005",
    }
    interruptions_df = make_in_scope_interruptions(
        spark,
        *[interruption(1, FIRNHORN, work_order="1200", **join_key)] * 2,
        interruption(2, FIRNHORN, **join_key),
        interruption(3, FIRNHORN, work_order="1200 "),
        interruption(4, FIRNHORN),
        interruption(5, VINDSKAR, work_order="1200", **join_key),
    )
    matches = collect_sorted_rows(
        match_interruptions(events_df, interruptions_df), "row_no", "problem_id", "rule"
    )
    assert matches == [(2, 1, "work_order"), (2, 2, "key"), (2, 3, "work_order")]


def test_shared_work_order_does_not_cause_join_fan_out(spark):
    header, row = make_grid(VINDSKAR.events, {"registration": "AAA", "log_number": "7"})
    distinct_row = concat(lit(row[:-1]), array(col("id").cast("string")))
    data_rows_df = spark.range(2, 50_002).select(
        lit(make_feed_path(VINDSKAR)), lit("OOS"), lit(0), "id", distinct_row
    )
    sheet_rows_df = table(
        spark, "sheet_rows", sheet(make_feed_path(VINDSKAR), [header])
    ).union(data_rows_df)
    problem_ids = explode(sequence(lit(9), lit(50_000)))
    interruptions_df = make_in_scope_interruptions(
        spark, interruption(0, VINDSKAR, work_order="7")
    ).withColumn("problem_id", problem_ids)
    events_df = build_loadable_events(
        sheet_rows_df, interruptions_df, BUILT_IN.only("vindskar")
    )
    assert collect_sorted_rows(events_df.groupBy("problem_id").count()) == [
        ("9", 50_000)
    ]


def test_repairs_two_row_report_header_and_builds_descriptions(spark):
    fields = {
        "registration": "NXA",
        "start_date": "05-03-2023",
        "ata_chapter": "05",
        "aircraft_type": "E195E2",
    }
    reports = [
        [
            None,
            "Report Type",
            "ATA",
            "Aircraft",
            "Aircraft",
            "Tech Log",
            "Cause Text",
            "Fix Text",
        ],
        ["Date", None, None, "Registration", "type", "Entry"],
        ["2023-03-05", "Cabin", "5", "PHNXA", None, None, "not this", "nor this"],
        ["2023-03-05", "Pilot", "5", "PHNXA", None, None, "Seal", "Changed\r\nit"],
    ]
    rows = [
        *sheet(
            make_feed_path(POLDERIK),
            make_grid(
                POLDERIK.events,
                {**fields, "event_type": "Damage", "event_text": " Straße "},
            ),
        ),
        *sheet(make_feed_path(POLDERIK), reports, name="Log", index=5, first_row=7),
    ]
    events_df = build_enriched_events(
        table(spark, "sheet_rows", rows), None, BUILT_IN.only("polderik")
    )
    assert collect_sorted_rows(
        events_df, "report_row_no", "event_description", "action_description"
    ) == [
        (
            10,
            "(**TYPE**: Damage)<br /><br />STRASSE<br /><br /> **PIREP CAUSE**: Seal",
            "Changed<br />it",
        )
    ]


def test_custom_feed_uses_own_converters_alongside_built_in_feeds(spark):
    @pandas_udf("string")
    def reverse_text(texts: pd.Series) -> pd.Series:
        return texts.str[::-1]

    feed = replace(
        CORALUX, events=replace(CORALUX.events, convert={"station": reverse_text})
    )
    fields = {
        "registration": "A",
        "start_date": "03/04/2023 7:05",
        "duration": "90",
        "station": " abc",
        "planned": "False",
    }
    rows = sheet(make_feed_path(feed), make_grid(feed.events, fields), "Groundings")
    rows += sheet(make_feed_path(AMBRA), make_grid(AMBRA.events, fields))
    events_df = build_loadable_events(
        table(spark, "sheet_rows", rows),
        make_in_scope_interruptions(spark),
        BUILT_IN.plus(feed),
    )
    assert collect_sorted_rows(
        events_df, "feed", "start_date", "downtime_hours", "station"
    ) == [
        ("ambra", date(2023, 4, 3), 90, "abc"),
        ("coralux", date(2023, 3, 4), 1.5, "cba"),
    ]
    assert len(BUILT_IN) == 6


def test_loads_feed_with_only_registration_column(spark):
    feed = Feed("bare", "BARE AIR", Layout(0, {"registration": "tail"}))
    sheet_rows_df = table(
        spark,
        "sheet_rows",
        sheet(make_feed_path(feed), [["Tail", "b", "c", "d", "e"], ["X-1"]]),
    )
    assert collect_sorted_rows(
        build_loadable_events(
            sheet_rows_df, make_in_scope_interruptions(spark), Feeds([feed])
        ),
        "registration",
        "start_date",
    ) == [("X-1", None)]


def test_rejects_duplicate_and_unknown_feed_names():
    with pytest.raises(ValueError, match="unique"):
        BUILT_IN.plus(AMBRA)
    with pytest.raises(ValueError, match="nowhere"):
        BUILT_IN.only("nowhere")
