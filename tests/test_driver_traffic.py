"""Check that narratives are not broadcast, even though high compression makes Spark underestimate their size."""

from collections import Counter
from datetime import date

from pyspark.sql.functions import col, lit, when

from groundtime.models import predictions
from groundtime.operators.changes import patch_by_id, reconcile_children
from groundtime.review.audit import find_reverted_edits
from groundtime.schemas import SCHEMAS


def table(spark, name, num_rows, /, **columns):
    """Build a synthetic DataFrame with the named table's schema, filling unspecified columns with nulls."""
    exprs = (
        columns.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in SCHEMAS[name]
    )
    return spark.range(num_rows, numPartitions=2).select(*exprs)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_find_reverted_edits_does_not_broadcast_events(spark):
    events_df = table(
        spark, "downtime_events", 50, event_id=col("id"), header=lit("Pump")
    )
    is_later_upload = col("id") >= 50
    review_rows_df = table(
        spark,
        "review_rows",
        100,
        event_id=col("id") % 50,
        source_file=when(is_later_upload, "b").otherwise("a"),
        row_no=col("id"),
        uploaded_at=lit(date(2023, 3, 1)),
        header=when(is_later_upload, "Pump").otherwise("Valve"),
    )
    reverted_df = find_reverted_edits(review_rows_df, events_df)
    assert sorted(reverted_df.collect()) == sorted(
        (str(n), "header", "Pump", "Valve", "a", "b") for n in range(50)
    )
    assert "Broadcast" not in get_executed_plan(reverted_df)


def test_fail_code_training_examples_do_not_broadcast_narratives(spark, monkeypatch):
    month = lit(date(2023, 3, 1))
    events_df = table(
        spark,
        "downtime_events",
        50,
        event_id=col("id"),
        header=lit("Pump"),
        reference_month=month,
    )
    links_df = table(
        spark, "event_fail_codes", 100, event_id=col("id") % 50, fail_code_id=lit("1")
    )
    codes_df = table(spark, "fail_codes", 1, fail_code_id=lit("1"), name=lit("LEAK"))
    training_inputs = []
    monkeypatch.setattr(
        predictions,
        "train_classifier",
        lambda examples, path: training_inputs.append(examples),
    )
    predictions.predict_fail_codes(
        events_df, links_df, codes_df, date(2023, 7, 1), "unused"
    )
    examples_df = training_inputs[0].select("tokens", "answer")
    assert examples_df.collect() == [(["pump"], "LEAK")] * 50
    assert "SortMergeJoin [event_id" in get_executed_plan(examples_df)


def test_applying_edits_does_not_broadcast_either_join_side(spark):
    stored_df = spark.range(50).selectExpr(
        "id AS event_id", "id AS link_id", "'LEAK' AS name"
    )
    edits_df = spark.range(10).selectExpr("id AS event_id", "'CRACK' AS name")
    patched_df = patch_by_id(stored_df, edits_df, "event_id")
    reconciled_df = reconcile_children(
        stored_df, edits_df, edits_df.select("event_id"), "event_id", "name", "link_id"
    )
    assert Counter(row.action for row in patched_df.collect()) == {
        "updated": 10,
        "kept": 40,
    }
    assert Counter(row.action for row in reconciled_df.collect()) == {
        "inserted": 10,
        "deleted": 10,
        "kept": 40,
    }
    assert "Broadcast" not in get_executed_plan(patched_df) + get_executed_plan(
        reconciled_df
    )
