"""Regression tests against physical plans that would not scale on a large cluster."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id

from groundtime.cli import discover_queries
from groundtime.feeds.matching import match_interruptions, match_reports
from groundtime.feeds.queries import interruption_scan

# Queries that build a single lazy plan from the source tables to the result.
LAZY_QUERIES = """
    monthly_file_scan retry_failed_files header_detect feed_event_rows event_timing pilot_report_scan
    match_interruptions_multi_rule match_pilot_reports feed_steppara pivot_contributions typed_review_scan
    flatten_relations sparse_records review_field_changes review_conflicts new_links stale_links event_dossiers
    feed_quality_report unknown_registrations resent_corrections store_integrity_audit problem_link_audit
    aircraft_monthly_availability downtime_rollup top_downtime_chapters fail_code_trend supplier_scorecard
    removal_reliability review_backlog
""".split()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BroadcastExchange",
    "SinglePartition",
    "EvalPython",
)


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_forced_broadcast_single_partition_or_python_udf(
    spark, tiny_dir, capsys, as_if_large, name
):
    plan = get_physical_plan(discover_queries()[name](spark, tiny_dir), capsys)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def test_interruption_scan_pushes_down_filters_and_prunes_columns(
    spark, tiny_dir, capsys
):
    df = interruption_scan(
        spark, "", f"{tiny_dir}/interruptions.parquet", "VINDSKAR", date(2023, 3, 9)
    )
    plan = get_physical_plan(df, capsys)
    for pushed_filter in (
        "EqualTo(record_type,INTER)",
        "EqualTo(airline_name,VINDSKAR)",
        "EqualTo(reference_month,2023-03-01)",
    ):
        assert pushed_filter in plan
    assert "airline_id" not in plan


def test_file_listing_does_not_read_file_content(spark, tiny_dir, capsys):
    assert "content" not in get_physical_plan(
        discover_queries()["retry_failed_files"](spark, tiny_dir), capsys
    )


def test_feed_query_pushes_down_airline_and_sheet_filters(spark, tiny_dir, capsys):
    plan = get_physical_plan(
        discover_queries()["feed_zubrava"](spark, tiny_dir), capsys
    )
    assert (
        "StringContains(source_file,ZUBRAVA)" in plan
        and "EqualTo(sheet,OUT-OF-SERVICE)" in plan
    )


@pytest.mark.parametrize(
    "name", ["correlate_events", "ingest_events", "apply_review", "export_review"]
)
def test_main_job_writes_have_no_unscalable_operators(
    spark, tiny_dir, capsys, as_if_large, monkeypatch, name
):
    written_dfs = []
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: written_dfs.append(df) or get_writer(df)),
    )
    discover_queries()[name](spark, tiny_dir)
    plans = "".join(get_physical_plan(df, capsys) for df in written_dfs)
    assert (
        written_dfs
        and [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []
    )


@pytest.mark.parametrize("match", [match_interruptions, match_reports])
def test_hot_key_join_is_distributed_across_tasks(spark, settings, match):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    date_col = lit(date(2023, 3, 1))
    id_col = col("id")
    skewed_df = spark.range(40_000).withColumns(
        {
            **dict.fromkeys(["reference_month", "event_date", "report_date"], date_col),
            **dict.fromkeys(["row_no", "report_row_no", "problem_id"], id_col),
            **dict.fromkeys(
                ["source_file", "ata_key", "log_number", "event_text", "problem_text"],
                lit("5"),
            ),
            **dict.fromkeys(["work_order", "action_text"], lit("6")),
            "feed": lit("ambra"),
            "registration": greatest(id_col, lit(3_999)).cast("string"),
        }
    )
    reports_df = skewed_df.select(
        "source_file", "feed", "report_date", "registration", "ata_key", "report_row_no"
    )
    right_df, right_id = (
        (skewed_df, "problem_id")
        if match is match_interruptions
        else (reports_df, "report_row_no")
    )
    pairs_df = match(skewed_df.drop(right_id), right_df).withColumn(
        "task", spark_partition_id()
    )
    task_stats = (
        pairs_df.groupBy("task")
        .agg(count("*"), F.sum(col("row_no") * col(right_id)))
        .collect()
    )
    _, counts, checksums = zip(*task_stats)
    assert sum(counts) == 4_000**2 + 36_000 and max(counts) < sum(counts) / 4
    assert sum(checksums) == sum(range(4_000)) ** 2 + sum(
        n * n for n in range(4_000, 40_000)
    )
