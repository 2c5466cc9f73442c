"""State persisted by earlier ingest runs: open rejects and the file history.

A store may be seeded with a ``run_ledger`` table that holds both. Later runs write them to separate tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from groundtime.functions.paths import file_key
from groundtime.sources.dropzone import exclude_processed_files
from groundtime.sources.store import Draft, Store


def open_rejects(store: Store) -> DataFrame:
    """Return the ``source_file`` and ``error`` of every failure in the last run."""
    if store.has("reject_ledger"):
        return store.read("reject_ledger")
    return (
        store.read("run_ledger")
        .filter(col("kind") == "reject")
        .select("source_file", "error")
    )


def file_history(store: Store) -> DataFrame:
    """Return the ``file_key`` of every previously discovered file."""
    seed_history = store.read("run_ledger").filter(col("kind") == "history")
    return store.read("file_history").union(
        seed_history.select(file_key(col("source_file")))
    )


def extend_history(draft: Draft, discovered_files: DataFrame) -> DataFrame:
    """Append the keys of newly discovered files to the file history, and return those files."""
    new_files = exclude_processed_files(discovered_files, file_history(draft.store))
    draft.append("file_history", new_files.select("file_key").distinct())
    return new_files
