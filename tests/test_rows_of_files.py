"""Test filtering rows to the source files of a run. All data is synthetic."""

import pytest
from pyspark.sql.functions import lit

from groundtime.plans import ingest


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_returns_exactly_the_rows_of_selected_files(spark, monkeypatch, filter_is_full):
    if filter_is_full:
        monkeypatch.setattr(ingest, "may_share_key", lambda *_: lit(True))
    rows_df = spark.range(100, numPartitions=2).selectExpr(
        "string(nullif(id % 10, 0)) AS source_file", "id AS row_no"
    )
    files_df = spark.createDataFrame(
        [("3",), ("3",), ("7",), ("gone",), (None,)], "source_file string"
    )
    selected_df = ingest.rows_of_files(rows_df.union(rows_df), files_df)
    assert sorted(selected_df.collect()) == sorted(
        2 * [(str(n % 10), n) for n in range(100) if n % 10 in (3, 7)]
    )


def test_cells_of_selected_files_are_not_shuffled(spark, monkeypatch, as_if_large):
    plans = []
    original_materialize = ingest.materialize

    def materialize_spy(df):
        if "cells" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(ingest, "materialize", materialize_spy)
    rows_df = spark.range(100, numPartitions=2).selectExpr(
        "string(id % 10) AS source_file", "array('Pump') AS cells"
    )
    assert (
        ingest.rows_of_files(
            rows_df, spark.range(5).selectExpr("string(id) AS source_file")
        ).count()
        == 50
    )
    assert len(plans) == 1 and "Exchange" not in plans[0]
