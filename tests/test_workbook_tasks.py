"""Tests for partitioning workbook writes across Spark tasks. All data is synthetic."""

from pyspark.sql.functions import col, lit, nullif, repeat, spark_partition_id, when

from groundtime.sources import workbook_sink
from groundtime.sources.workbook_sink import write_workbooks
from groundtime.sources.xlsx import Workbook


def test_large_workbooks_are_written_by_separate_tasks(spark, tmp_path, monkeypatch):
    df = spark.range(12 * 100, numPartitions=2).select(
        "id",
        nullif(col("id") % 12, lit(0)).alias("month"),
        repeat(lit("leak "), 5_000).alias("text"),
    )
    df_class, captured_dfs = type(df), []
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda *args: captured_dfs.append(args[0]) or map_in_arrow(*args),
    )
    assert (
        write_workbooks(df, str(tmp_path), ["id", "text"], ["month"], ["id"]).count()
        == 12
    )
    tasks = (
        captured_dfs[0]
        .select("_file", spark_partition_id().alias("task"))
        .distinct()
        .collect()
    )
    assert len(tasks) == len({row.task for row in tasks}) == 12


def test_only_sheets_exceeding_row_limit_are_range_partitioned(
    spark, tmp_path, monkeypatch
):
    df = spark.range(24, -1, -1, numPartitions=3).withColumn(
        "month", when(col("id") < 20, col("id") % 5)
    )
    sorted_row_counts = []
    chunk_by_range = workbook_sink.chunk_by_range

    def chunk_by_range_spy(input_df, *args):
        sorted_row_counts.append(input_df.count())
        return chunk_by_range(input_df, *args)

    monkeypatch.setattr(workbook_sink, "chunk_by_range", chunk_by_range_spy)
    write_workbooks(df, str(tmp_path), ["id"], ["month"], ["id"], rows_per_workbook=4)
    sheets = [
        [cells[0] for *_, cells in Workbook(path.read_bytes()).rows()]
        for path in tmp_path.glob("*.xlsx")
    ]
    expected = [*(range(month, 20, 5) for month in range(5)), range(20, 24), [24]]
    assert sorted(sheets) == sorted(["id", *map(str, ids)] for ids in expected)
    assert sorted_row_counts == [5]
