"""Split a corpus into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Sampling can only estimate shard boundaries. This module counts the exact bytes below each candidate boundary,
using a narrow table of keys and sizes, and refines the candidates until every boundary is within tolerance.
Only this boundary search collects data to the driver. Within a shard, a distributed histogram of key prefixes
defines *runs* of consecutive slots, which tasks can sort independently. The full documents are then shuffled
once. Only built-in functions are used.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    conv,
    count,
    crc32,
    first,
    floor,
    get,
    isnotnull,
    left,
    lit,
    log,
    lpad,
    octet_length,
    pmod,
    row_number,
    rpad,
    sequence,
    size,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from groundtime.runtime.scratch import materialize, new_scratch_path, scratch_scope

# Bytes added to each document's size to account for its ID.
ID_BYTES = 8

# Each pass narrows the key range around an unresolved boundary by this factor.
_PROBES_PER_CUT = 16
# Runs are hash-partitioned into files, so each file needs several runs to approach its target size.
_RUNS_PER_FILE = 4
# Sort keys are hexadecimal, so this sentinel sorts after all of them.
_MAX_KEY_SENTINEL = "G"
_KEY_DIGITS = 32
# Maximum number of hexadecimal digits that a double can represent exactly.
_EXACT_DIGITS = 13
# A run contains the keys within a shard that start with a given prefix.
_RUN_KEY = ["shard", "prefix"]


def _sort_key(key: Column, tie_breaker: Column) -> Column:
    """Encode a pair of longs as an order-preserving hexadecimal string, with nulls first."""
    min_long = lit(-(1 << 63))
    unsigned = (
        coalesce(part.cast("long"), min_long).bitwiseXOR(min_long)
        for part in (key, tie_breaker)
    )
    return concat(*(lpad(F.hex(part), 16, "0") for part in unsigned))


def _range_number(sort_key: Column, boundaries: Sequence[str]) -> Column:
    """Count the sorted ``boundaries`` less than or equal to the key using binary search."""
    boundary_array = split(lit(",".join(boundaries)), ",")
    strides = lit(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    ).cast("array<int>")

    def advance_search(state: Column, stride: Column) -> Column:
        next_pos = state.below + stride
        return when(
            get(boundary_array, next_pos - 1) <= state.key,
            state.withField("below", next_pos),
        ).otherwise(state)

    # Store the key in the accumulator. Spark can miss a column that is referenced only inside a lambda and
    # then copy the search expression to the other side of a join, where that column does not exist.
    initial_state = struct(sort_key.alias("key"), lit(0).alias("below"))
    return aggregate(strides, initial_state, advance_search, lambda state: state.below)


def _histogram(sizes: DataFrame, *group_cols: Column | str) -> DataFrame:
    return sizes.groupBy(*group_cols).agg(
        F.min("sort_key").alias("low"),
        F.max("sort_key").alias("high"),
        count("*").alias("rows"),
        F.sum("size").alias("bytes"),
    )


def find_splitters(
    sizes: DataFrame, target_offsets: Sequence[float], tolerance_bytes: float
) -> list[str]:
    """Return a boundary key for each target byte offset in key-ordered ``sizes``, within ``tolerance_bytes``.

    If a single key spans the target offset, its nearer edge is used as the boundary. Each pass collects at most
    ``_PROBES_PER_CUT + 2`` rows per target, regardless of table size.
    """
    probes: list[str] = []
    while True:
        buckets = sorted(
            _histogram(
                sizes, _range_number(col("sort_key"), probes).alias("cell")
            ).collect()
        )
        edges = [*(bucket.low for bucket in buckets), _MAX_KEY_SENTINEL]
        byte_offsets = [0, *accumulate(bucket.bytes for bucket in buckets)]

        splitters = []
        unresolved_counts = Counter()
        next_probes = set()
        for target in target_offsets:
            idx = bisect_right(byte_offsets, target) - 1
            nearest_idx = (
                idx
                if target - byte_offsets[idx] <= byte_offsets[idx + 1] - target
                else idx + 1
            )
            splitters.append(edges[nearest_idx])
            next_probes.update(edges[idx : idx + 2])
            if (
                abs(byte_offsets[nearest_idx] - target) > tolerance_bytes
                and buckets[idx].low != buckets[idx].high
            ):
                unresolved_counts[idx] += 1
        if not unresolved_counts:
            return splitters

        for idx, num_targets in unresolved_counts.items():
            low, high, steps = (
                int(buckets[idx].low, 16),
                int(buckets[idx].high, 16),
                num_targets * _PROBES_PER_CUT,
            )
            next_probes.update(
                f"{low + (high - low) * step // steps:032X}"
                for step in range(1, steps + 1)
            )
        probes = sorted(next_probes)


def _refined_prefix_length(max_run_bytes: float) -> Column:
    """Return the prefix length that splits a bucket into parts of at most half a run, assuming uniform keys."""
    lengths = sequence(lit(1), lit(_KEY_DIGITS))
    common_len = size(
        F.filter(lengths, lambda length: left("low", length) == left("high", length))
    )
    low, high = (
        conv(
            rpad(substring(edge, common_len + 1, _EXACT_DIGITS), _EXACT_DIGITS, "0"),
            16,
            10,
        ).cast("double")
        for edge in ("low", "high")
    )
    target_width = (high - low) * max_run_bytes / (2 * col("bytes"))
    return (common_len + _EXACT_DIGITS - floor(log(16.0, target_width))).cast("int")


def _lengthen_prefixes(
    rows: DataFrame, crowded: DataFrame, how: str = "left"
) -> DataFrame:
    """Split each oversized run in ``crowded`` by extending its rows' prefixes to ``digits`` characters."""
    new_prefix = coalesce(left("sort_key", "digits"), "prefix")
    return (
        rows.join(crowded, _RUN_KEY, how)
        .withColumn("prefix", new_prefix)
        .drop("digits")
    )


def _find_runs(
    sizes: DataFrame, max_run_bytes: float, runs_dir: str
) -> tuple[list[DataFrame], DataFrame]:
    """Split shards until each run has at most ``max_run_bytes`` or one key, without collecting to the driver.

    Return the oversized runs from each pass and each final run's ``first_slot``, materialized in ``runs_dir``.
    Uniformly distributed keys converge in one pass, so only whole shards and runs around hot keys are oversized.
    """
    oversized_by_pass, final_buckets = [], []
    needs_split = (col("bytes") > max_run_bytes) & (col("low") != col("high"))
    while True:
        buckets = materialize(_histogram(sizes, *_RUN_KEY))
        final_buckets.append(buckets.filter(~needs_split))
        oversized = buckets.filter(needs_split).select(
            *_RUN_KEY, _refined_prefix_length(max_run_bytes).alias("digits")
        )
        if oversized.isEmpty():
            break
        oversized_by_pass.append(
            materialize(
                oversized.hint("rebalance"),
                f"{runs_dir}/crowded-{len(oversized_by_pass)}",
            )
        )
        sizes = _lengthen_prefixes(sizes, oversized_by_pass[-1], "inner")

    first_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("low")) - col(
        "rows"
    )
    runs = reduce(DataFrame.unionByName, final_buckets).select(
        *_RUN_KEY, first_slot.alias("first_slot")
    )
    return oversized_by_pass, materialize(runs, f"{runs_dir}/runs")


def shard_documents(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    tolerance: float = 0.002,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within that shard, numbered consecutively from 0.

    A document's size is the UTF-8 byte length of its text plus ``ID_BYTES``. Each boundary deviates from its
    target offset by at most ``tolerance`` times the shard size, or half the size of the document spanning that
    offset. Shards and slots are ordered by the integer ``key``, which defaults to a hash of the ID to shuffle
    the corpus. Rows with equal keys are ordered by a hash of ID and text and may be split across shards, so
    hot keys do not cause skew. Each shard is sorted by tasks that process about ``file_bytes`` each, made up of
    several runs of consecutive slots. The amount of data collected to the driver depends only on the shard count.

    Null text is sized as an empty string, and null keys sort first. Duplicate rows get consecutive slots in the
    same shard. Some shards may be empty if documents are very few or very large, and empty input returns no rows.
    All columns are preserved, but existing ``shard`` and ``slot`` columns are overwritten. ``docs`` is read twice
    and must return the same rows both times.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_docs = docs.select(
        _sort_key(
            xxhash64("doc_id") if key is None else key, xxhash64("doc_id", "text")
        ).alias("sort_key"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + ID_BYTES).alias("size"),
        struct("*").alias("document"),
    )

    runs_dir = new_scratch_path(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        sizes = materialize(keyed_docs.select("sort_key", "size"))
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        target_offsets = (
            [total_bytes * n / shards for n in range(1, shards)] if total_bytes else []
        )
        splitters = find_splitters(
            sizes, target_offsets, tolerance * total_bytes / shards
        )
        initial_run_cols = {
            "shard": _range_number(col("sort_key"), splitters),
            "prefix": lit(""),
        }
        oversized_by_pass, runs = _find_runs(
            sizes.withColumns(initial_run_cols), file_bytes / _RUNS_PER_FILE, runs_dir
        )

    files_per_shard = max(ceil(total_bytes / shards / file_bytes), 1)
    file_id = col("shard") * files_per_shard + pmod(
        F.hash("prefix"), lit(files_per_shard)
    )
    # Each run's metadata row is shuffled to the same partition as its documents. Its null key sorts before them.
    run_window = (
        Window.partitionBy("file", "prefix")
        .orderBy("sort_key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded_docs = (
        reduce(
            _lengthen_prefixes,
            oversized_by_pass,
            keyed_docs.withColumns(initial_run_cols),
        )
        .unionByName(runs, allowMissingColumns=True)
        .withColumn("file", file_id)
        .repartitionById(shards * files_per_shard, "file")
        .withColumn(
            "slot",
            first("first_slot").over(run_window) + row_number().over(run_window) - 2,
        )
        .filter(isnotnull("sort_key"))
    )
    document = (
        col("document").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return sharded_docs.select(document.alias("document")).select("document.*")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's checksum and position across 24 size-balanced shards. Identical texts are adjacent."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shard_documents(docs, 24, key=xxhash64("text")).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def write_shards(
    spark: SparkSession, data_dir: str, output: str, shards: int = 24
) -> None:
    """Write the documents to Parquet in shuffled order, partitioned by shard. Each file is sorted by slot."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    shard_documents(docs, shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output)
