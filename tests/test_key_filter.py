"""Tests for prefiltering store scans by a batch's join keys."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, xxhash64

from groundtime.operators.bloom import may_share_key
from tests.compare import collect_sorted_rows

JOIN_KEY = ["aircraft_id", "start_date", "start_time"]


def keys(spark, count):
    """Generate distinct join keys over a fixed set of dates and aircraft."""
    row_id = col("id")
    start_date = date_add(lit(date(2023, 3, 1)), (row_id % 7).cast("int"))
    return (
        spark.range(count)
        .select((row_id % 10).cast("string"), start_date, F.hex(xxhash64(row_id)))
        .toDF(*JOIN_KEY)
    )


def test_filtered_row_count_stays_small_as_store_grows(
    spark, tmp_path, capsys, as_if_large
):
    batch = keys(spark, 100)
    for size in (20_000, 200_000):
        keys(spark, size).write.parquet(str(tmp_path / str(size)))
        filtered_df = spark.read.parquet(str(tmp_path / str(size))).filter(
            may_share_key(batch, JOIN_KEY)
        )
        assert (
            set(collect_sorted_rows(filtered_df)) >= set(collect_sorted_rows(batch))
            and filtered_df.count() < 110
        )
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(start_date,2023-03-01)" in plan and "Exchange" not in plan
    )


def test_no_false_negatives_for_null_keys_or_large_batches(spark):
    rows = [("A", None, None), ("A", date(2023, 3, 1), None), (None, None, None)]
    null_keys = spark.createDataFrame(rows, keys(spark, 1).schema.toNullable())
    large_batch = keys(spark, 400_000)
    assert collect_sorted_rows(
        null_keys.union(keys(spark, 50)).filter(may_share_key(null_keys, JOIN_KEY))
    ) == collect_sorted_rows(null_keys)
    assert large_batch.filter(may_share_key(large_batch, JOIN_KEY)).count() == 400_000
    assert large_batch.filter(may_share_key(large_batch.limit(0), JOIN_KEY)).isEmpty()
