"""Export a snapshot of a store's current records to a folder of tables, or compact its tables in place."""

from functools import partial

from pyspark.sql.functions import col, lit

from groundtime.operators.shaping import conform_to_schema, with_metadata
from groundtime.runtime.scratch import run_concurrently
from groundtime.schemas import SCHEMAS, SEED_TABLES
from groundtime.sources.ledgers import file_history, open_rejects
from groundtime.sources.store import Store
from groundtime.sources.tables import get_file_format


def write_snapshot(store: Store, folder: str) -> None:
    """Write the records, open rejects and file history as ``<table>.parquet``.

    The snapshot can be read by named queries, or used to seed a new store that resumes from the same state
    without the version history.
    """
    history = file_history(store).select(
        col("file_key").alias("source_file"), lit("history").alias("kind")
    )
    ledger = history.unionByName(
        open_rejects(store).withColumn("kind", lit("reject")), allowMissingColumns=True
    )
    tables = {
        name: with_metadata(store.read(name), store.schema(name))
        for name in SEED_TABLES
    }
    tables["run_ledger"] = conform_to_schema(ledger, SCHEMAS["run_ledger"])
    write_tasks = (
        partial(df.write.parquet, f"{folder}/{name}.parquet")
        for name, df in tables.items()
    )
    run_concurrently(store.spark, *write_tasks)


def compact(store: Store, buckets: int | None = None) -> None:
    """Rewrite each partitioned table in full, so that readers no longer have to list its incremental writes.

    ``buckets`` sets the number of hash buckets for links and removals from now on. An edit rewrites a whole bucket,
    so aim for about 1 GB per bucket.
    """
    draft = store.draft()
    draft.buckets = buckets or draft.buckets
    partitioned_tables = [
        table for table in store.folders if get_file_format(table).partition_by
    ]
    run_concurrently(
        store.spark,
        *(
            partial(draft.replace, table, store.read(table))
            for table in partitioned_tables
        ),
    )
    store.publish(draft, {"buckets": draft.buckets})
