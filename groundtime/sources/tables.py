"""Table file formats, partitioning and readers. Tables are always read with their declared schemas."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod
from pyspark.sql.types import StructField, StructType

from groundtime.operators.shaping import conform_to_schema, normalize_headers
from groundtime.runtime.scratch import PARQUET_OPTIONS
from groundtime.schemas import SCHEMAS

# A function that reads a table by name, such as ``Store.read``.
Tables = Callable[[str], DataFrame]

# CSV options that round-trip any cell text: quotes are doubled, and whitespace and line breaks are preserved.
LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Disable Hadoop's checksum files: users edit these CSVs in place, which would be reported as corruption.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# The default number of hash buckets for event child tables. A store can be configured with more.
EVENT_BUCKETS = 16


@dataclass(frozen=True)
class FileFormat:
    """The format, options and partition columns that Spark writes a table with."""

    name: str = "parquet"
    options: Mapping[str, str] = field(default_factory=PARQUET_OPTIONS.copy)
    partition_by: tuple[str, ...] = ()

    def placed(self, df: DataFrame, buckets: int) -> DataFrame:
        """Add the ``event_bucket`` column, hashed from ``event_id``, if the table is partitioned by it."""
        if "event_bucket" not in self.partition_by:
            return df
        return df.withColumn("event_bucket", pmod(F.hash("event_id"), lit(buckets)))

    def part(self) -> Column:
        """Return the partition key: a row's partition values joined with ``/``, skipping nulls."""
        return concat_ws("/", *(col(name).cast("string") for name in self.partition_by))

    def write(self, df: DataFrame, folder: str, buckets: int) -> None:
        """Write to a new folder, rebalancing to avoid small files. Large partitions are still split across tasks."""
        if self.partition_by:
            df = self.placed(df, buckets).hint("rebalance", *self.partition_by)
        df.write.save(
            folder, self.name, partitionBy=list(self.partition_by), **self.options
        )


_PARTITIONED_BY_MONTH = FileFormat(partition_by=("reference_month",))
_PARTITIONED_BY_FEED_AND_MONTH = FileFormat(partition_by=("feed", "reference_month"))
_PARTITIONED_BY_EVENT_BUCKET = FileFormat(partition_by=("event_bucket",))
_FILE_FORMATS = {
    "reject_ledger": FileFormat("csv", {**LOSSLESS_CSV, "sep": ";"}),
    "change_batches": FileFormat(
        "text", {}, partition_by=("entity", "action", "batch")
    ),
    **dict.fromkeys(
        ["interruption_matches", "pilot_report_matches"], _PARTITIONED_BY_FEED_AND_MONTH
    ),
    **dict.fromkeys(
        ["downtime_events", "event_history", "patched_events", "backfilled_problems"],
        _PARTITIONED_BY_MONTH,
    ),
    **dict.fromkeys(
        ["event_fail_codes", "event_root_codes", "part_removals"],
        _PARTITIONED_BY_EVENT_BUCKET,
    ),
}


def get_file_format(name: str) -> FileFormat:
    """Return the file format that the store uses for a table."""
    return _FILE_FORMATS.get(name, FileFormat())


def with_own_metadata(spark: SparkSession, name: str, path: str) -> StructType:
    """Return a table's declared schema, with field metadata overridden by that of the Parquet files at ``path``."""
    file_metadata = {
        column.name: column.metadata for column in spark.read.parquet(path).schema
    }
    merged = (
        (column, column.metadata | file_metadata.get(column.name, {}))
        for column in SCHEMAS[name]
    )
    return StructType(
        [
            StructField(column.name, column.dataType, metadata=metadata)
            for column, metadata in merged
        ]
    )


def make_table_reader(spark: SparkSession, data_dir: str) -> Tables:
    """Return a function that reads tables from ``data_dir`` by name."""
    return lambda name: spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 16 << 30
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    # Use a glob because it can match a single file, whereas a plain path must be a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, which the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(lit(None).cast(SCHEMAS[name]).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_source(
    spark: SparkSession,
    name: str,
    source: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the table ``name`` from a JDBC URL, a Parquet path or a catalog table or view.

    ``options`` are passed to Spark's reader. For JDBC, they specify the view (``dbtable``) and how to partition
    the read (``partitionColumn`` and its bounds). Filters and projections are pushed down to the source.
    """
    reader = spark.read.options(**(options or {}))
    if source.startswith("jdbc:"):
        df = reader.format("jdbc").load(url=source)
    elif "/" in source:
        df = reader.schema(SCHEMAS[name]).parquet(source)
    else:
        df = reader.table(source)
    df = normalize_headers(df)
    missing_columns = sorted(set(SCHEMAS[name].names) - set(df.columns))
    if missing_columns:
        raise ValueError(
            f"The source of {name} lacks the columns {', '.join(missing_columns)}."
        )
    return conform_to_schema(df, SCHEMAS[name])
