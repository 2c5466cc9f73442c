"""The monthly close job: run correlate, ingest, apply and export on one store, then reconcile the result."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit

from groundtime.functions.numbers import total
from groundtime.plans.apply import apply_sheet
from groundtime.plans.correlate import correlate, load_matches
from groundtime.plans.export import build_export_path, export_sheet, read_exported_sheet
from groundtime.plans.ingest import Deliveries, Rules, ingest, rows_of_files
from groundtime.runtime.scratch import create_scratch_folder
from groundtime.schemas import SCHEMAS
from groundtime.sources.dropzone import DEFAULT_WINDOW, RunWindow
from groundtime.sources.store import Store, create_temp_store


def reconcile_monthly_totals(
    sheet: DataFrame, events: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the exported ``sheet`` totals and the number of newly ingested events per reference month."""
    event_totals = sheet.groupBy("event_id").agg(
        count("*").alias("lines"),
        bool_or("chargeable").alias("charged"),
        count("fail_code__name").alias("codes"),
    )
    monthly_totals = (
        event_totals.join(events, "event_id")
        .groupBy("reference_month")
        .agg(
            count("*").alias("events"),
            count_if("charged").alias("chargeable_events"),
            count_if(col("codes") > 0).alias("coded_events"),
            F.sum("lines").alias("sheet_lines"),
            total("downtime_hours").alias("downtime_hours"),
        )
    )
    inserted_counts = (
        outcomes.filter(col("outcome") == "inserted").groupBy("reference_month").count()
    )
    return monthly_totals.join(inserted_counts, "reference_month", "left").select(
        "reference_month",
        "events",
        coalesce("count", lit(0)).alias("new_events"),
        *monthly_totals.columns[2:],
    )


def close_month(
    store: Store,
    deliveries: Deliveries,
    interruptions: DataFrame,
    review_rows: DataFrame,
    config: Rules,
    export_folder: str,
    close_id: str,
) -> DataFrame:
    """Run the four jobs in order, each on the previous job's published output, and return the reconciliation.

    Each job records a completion marker for ``close_id`` in the version that it publishes. Rerunning the same close
    on any date skips the completed jobs and reports the same figures. New input requires a new ``close_id``.
    """
    correlate_marker, ingest_marker, apply_marker, export_marker = (
        f"close {close_id}: {job}" for job in ("correlate", "ingest", "apply", "export")
    )
    if correlate_marker not in store.marks:
        sheet_rows = deliveries.sheet_rows(None)
        markers = {correlate_marker: store.version + 1}
        correlate(
            store,
            sheet_rows,
            interruptions,
            feeds=config.feeds,
            scope=config.scope,
            marks=markers,
        )
        deliveries = replace(deliveries, sheet_rows=partial(rows_of_files, sheet_rows))
    if ingest_marker not in store.marks:
        ingest(
            store,
            deliveries,
            load_matches(store),
            config,
            marks={ingest_marker: store.version + 1},
        )
    if apply_marker not in store.marks:
        apply_sheet(store, review_rows, {apply_marker: store.version + 1})

    post_apply_snapshot = Store(
        store.spark, store.root, version=store.marks[apply_marker]
    )
    if export_marker not in store.marks:
        path = build_export_path(export_folder)
        export_sheet(post_apply_snapshot.read, path)
        store.publish(store.draft(), {export_marker: path})
    sheet = read_exported_sheet(store.spark, store.marks[export_marker])
    outcomes = store.read("ingest_outcomes").filter(
        col("version") == store.marks[ingest_marker]
    )
    return reconcile_monthly_totals(
        sheet, post_apply_snapshot.read("downtime_events"), outcomes
    )


def monthly_close(
    spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run all four jobs on one store, and return the final export reconciled by month."""
    drop_files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{data_dir}/drop_files.parquet"
    )
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    interruptions = spark.read.schema(SCHEMAS["interruptions"]).parquet(
        f"{data_dir}/interruptions.parquet"
    )
    uploads = spark.read.schema(SCHEMAS["review_rows"]).parquet(
        f"{data_dir}/review_rows.parquet"
    )
    store = create_temp_store(spark, data_dir)
    deliveries = Deliveries.from_tables(drop_files, sheet_rows)
    export_folder = create_scratch_folder(spark, "export")
    return close_month(
        store,
        deliveries,
        interruptions,
        uploads,
        Rules(window),
        export_folder,
        close_id="trial",
    )
