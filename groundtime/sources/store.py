"""The event store: a set of Spark-written tables with atomic multi-table commits.

Plain Parquet has no transactions, so a job writes each output to a new folder and then commits by publishing
a small manifest that lists the folders of every table. Readers use the latest manifest. A job that fails
before committing therefore has no visible effect, and data is never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit
from pyspark.sql.types import StructType

from groundtime.operators.shaping import conform_to_schema, with_metadata
from groundtime.runtime.folders import Folder
from groundtime.runtime.scratch import create_scratch_folder
from groundtime.schemas import SCHEMAS, SEED_TABLES
from groundtime.sources.tables import (
    EVENT_BUCKETS,
    empty_table,
    get_file_format,
    with_own_metadata,
)

Markers = Mapping[str, int | str]


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of this job's writes are visible, so it is safe to retry."""


class Store:
    """A snapshot of the store at ``root``, at the given ``version`` or the latest by default.

    ``seed`` is a folder of ``<table>.parquet`` tables that initializes a store with no versions, excluding the tables
    in ``unseeded``. Seed tables are read in place and never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: str | None = None,
        version: int | None = None,
        unseeded: Collection[str] = (),
    ):
        self.spark = spark
        self._versions = Folder(spark, f"{root}/versions")
        self._event_schema = cache(partial(with_own_metadata, spark, "downtime_events"))
        self.root = self._versions.location.removesuffix("/versions")
        self.version = 0
        self.folders = {}
        self.rewritten = {}
        self.marks = {}
        self.move_to(version)
        if seed and not self.version:
            seed_folder = Folder(spark, seed)
            seed_tables = (
                name
                for name in SEED_TABLES
                if name not in unseeded and seed_folder.holds(f"{name}.parquet")
            )
            self.folders = {
                name: [f"{seed_folder.location}/{name}.parquet"] for name in seed_tables
            }

    def move_to(self, version: int | None = None) -> None:
        """Load the given version, or refresh to the latest published version by default."""
        if version is None:
            stems = (name.removesuffix(".json") for name in self._versions.names())
            version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        if version != self.version:
            manifest = json.loads(self._versions.read_file(f"{version:08d}.json"))
            self.folders, self.rewritten, self.marks = (
                manifest["folders"],
                manifest["rewritten"],
                manifest["marks"],
            )
            self.version = version

    def has(self, table: str) -> bool:
        """Check whether the table has been written or seeded."""
        return table in self.folders

    def schema(self, table: str) -> StructType:
        """Return a table's declared schema. Events use the field metadata of ``event_fields``, or else their own."""
        metadata_paths = table == "downtime_events" and (
            self.folders.get("event_fields") or self.folders.get(table)
        )
        return (
            self._event_schema(metadata_paths[0]) if metadata_paths else SCHEMAS[table]
        )

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given ``partitions``. A table that was never written is empty.

        Rows superseded by a partition rewrite are excluded. The filters use only partition columns, so Spark can prune.
        """
        df = _scan_table(self, table, self.folders.get(table, []))
        partition_key = get_file_format(table).part
        if table in self.rewritten:
            min_version = from_json(
                lit(json.dumps(self.rewritten[table])), "map<string, string>"
            )[partition_key()]
            df = df.filter(col("write") >= coalesce(min_version, lit("")))
        return (
            df if partitions is None else df.filter(partition_key().isin(*partitions))
        ).select(SCHEMAS[table].names)

    def draft(self) -> "Draft":
        """Start a draft of the next version."""
        return Draft(self)

    def publish(self, draft: "Draft", markers: Markers | None = None) -> None:
        """Commit a draft as the current version. Fails if another job has committed since the draft was started.

        ``markers`` are saved in the same commit, which lets a job checkpoint its progress.
        """
        manifest = {
            "folders": draft.folders,
            "rewritten": draft.rewritten,
            "marks": {**self.marks, **(markers or {})},
        }
        try:
            self._versions.create_file(
                f"{draft.version:08d}.json", json.dumps(manifest, indent=1).encode()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job has published version {draft.version} of {self.root}."
            ) from error
        self.move_to(draft.version)


class Draft:
    """Staged writes for the next version of a store, invisible to readers until published."""

    def __init__(self, store: Store):
        self.store = store
        self.version = store.version + 1
        self.folders = dict(store.folders)
        self.rewritten = dict(store.rewritten)
        self.buckets = store.marks.get("buckets", EVENT_BUCKETS)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the entire table and return the rows written."""
        self.folders[table] = []
        self.rewritten.pop(table, None)
        return self.append(table, df)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows without rewriting existing data, and return the appended rows."""
        folder = (
            f"{self.store.root}/{table}/write={self.version:08d}-{uuid.uuid4().hex}"
        )
        df = conform_to_schema(df, schema := self.store.schema(table))
        output_df = with_metadata(df, schema) if table == "downtime_events" else df
        get_file_format(table).write(output_df, folder, self.buckets)
        new_folders = (
            [folder]
            if set(Folder(self.store.spark, folder).names()) - {"_SUCCESS"}
            else []
        )
        self.folders[table] = [*self.folders.get(table, []), *new_folders]
        return _scan_table(self.store, table, new_folders).select(schema.names)

    def rewrite(
        self,
        table: str,
        affected_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions (months or event buckets) that ``affected_rows`` belong to by applying ``transform``."""
        partition_keys = (
            get_file_format(table)
            .placed(affected_rows, self.buckets)
            .select(get_file_format(table).part())
        )
        if partitions := [
            partition for (partition,) in partition_keys.distinct().collect()
        ]:
            self.append(table, transform(self.store.read(table, partitions)))
            self.rewritten[table] = self.rewritten.get(table, {}) | dict.fromkeys(
                partitions, f"{self.version:08d}"
            )


def create_temp_store(
    spark: SparkSession, data_dir: str | None = None, unseeded: Collection[str] = ()
) -> Store:
    """Create a temporary store for dry runs, seeded from the tables in ``data_dir``."""
    return Store(
        spark, create_scratch_folder(spark, "store"), seed=data_dir, unseeded=unseeded
    )


def _scan_table(store: Store, table: str, folders: list[str]) -> DataFrame:
    """Read all rows in the folders, with their partition columns. Seed rows get an empty ``write``, which sorts first."""
    file_format = get_file_format(table)
    table_root = f"{store.root}/{table}/"
    reader = (
        store.spark.read.schema(store.schema(table))
        .format(file_format.name)
        .options(**file_format.options)
    )
    seed_paths = [p for p in folders if table_root not in p]
    store_paths = [p for p in folders if table_root in p]
    scans = [] if folders else [empty_table(store.spark, table).to(store.schema(table))]
    scans += [reader.load(seed_paths)] if seed_paths else []
    buckets = store.marks.get("buckets", EVENT_BUCKETS)
    scans = [
        file_format.placed(df, buckets).withColumn("write", lit("")) for df in scans
    ]
    return reduce(
        DataFrame.unionByName,
        (
            [*scans, reader.load(store_paths, basePath=table_root)]
            if store_paths
            else scans
        ),
    )
