"""Mine hard negatives: rows with a different label that score almost as high against an anchor as its positives do.

Candidates are sorted along a Hilbert curve and written to Parquet in blocks, which clusters similar vectors. Each
block has a *zone map* with the min and max of every dimension, from which interval arithmetic gives bounds on every
score in the block. A *query* is an anchor's top-k search within a score range, keyed by the ``_WINDOW`` columns, and
scans only the blocks whose bounds overlap that range. The result is exact. Pruning depends on the data: most blocks
are skipped for clustered or low-dimensional vectors, and almost none for uniformly spread high-dimensional ones.

Queries are batched into *lanes* and blocks are grouped into *shards*, both of bounded size. A task processes one lane
and one shard at a time, so frequent labels and duplicate vectors do not cause partition skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from groundtime.operators.ordered import chunk_by_range, keep_first, add_row_index
from groundtime.runtime.scratch import materialize, run_concurrently
from groundtime.runtime.workers import ship_package

_LARGEST = 2**63 - 1
_CURVE_BITS = 6
# Zone maps are about 1% of the size of their blocks, so one task can plan reads for this many shards (a page).
_SHARDS_PER_PAGE = 64
# Number of zone maps per batch when computing score bounds.
_ZONES_AT_ONCE = 256

_WINDOW = ["anchor_id", "positive_id"]
_NUMBERS = pa.list_(pa.int64())
_ZONE = {
    **dict.fromkeys(["block", "first_id", "low_label", "high_label"], pa.int64()),
    **dict.fromkeys(["low", "high"], _NUMBERS),
}
_BLOCKS = pa.schema(_ZONE | dict.fromkeys(["ids", "labels", "vectors"], _NUMBERS))
# ``readers`` is a bitmap with one bit per query in the lane.
_READS = pa.schema(
    {**dict.fromkeys(["lane", "shard", "block"], pa.int64()), "readers": pa.binary()}
)
_FOUND = pa.schema(dict.fromkeys([*_WINDOW, "vec_id", "score"], pa.int64()))


def quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows, quantise each component ``x`` to ``floor(scale * x)`` and deduplicate by id."""
    is_finite = forall(
        "embedding", lambda value: (F.abs(value.cast("double")) < inf).eqNullSafe(True)
    )
    quantised = embeddings.where(
        isnotnull("vec_id") & isnotnull("label") & is_finite
    ).select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        transform("embedding", lambda value: floor(value.cast("double") * scale)).alias(
            "vector"
        ),
        is_anchor.alias("is_anchor"),
    )
    return keep_first(quantised, ["vec_id"], ["label", "vector", "is_anchor"])


def hilbert_keys(cells: np.ndarray, bits: int = _CURVE_BITS) -> list[bytes]:
    """Return the Hilbert index of each row of grid coordinates as sortable bytes (Skilling, 2004)."""
    axes = cells.T.astype(np.uint8, order="C")
    levels = [np.uint8(1 << bit) for bit in reversed(range(bits))]
    for level in levels[:-1]:
        for axis in axes:
            is_bit_set = (axis & level) > 0
            swap_mask = (axes[0] ^ axis) & (level - 1) * ~is_bit_set
            axes[0] ^= swap_mask | (level - 1) * is_bit_set
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    axes ^= np.bitwise_xor.reduce(
        [(level - 1) * ((axes[-1] & level) > 0) for level in levels]
    )
    return list(
        map(
            bytes,
            np.packbits(np.concatenate([axes & level for level in levels]).T, axis=1),
        )
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products. Use doubles, which are much faster, where they are exact (below 2^53)."""
    if (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
        < 2**53
    ):
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split one sorted partition, which is no larger than a shard, into blocks with their zone maps."""
    if not (record_batches := list(batches)):
        return
    partition = pa.Table.from_batches(record_batches)
    for block_id, start in enumerate(
        range(0, len(partition), block_rows), partition["run"][0].as_py() << 32
    ):
        rows = partition.slice(start, block_rows)
        ids = rows["vec_id"].to_numpy()
        labels = rows["label"].to_numpy()
        vectors = _to_matrix(rows["vector"])
        zone_map = (
            ids.min(),
            labels.min(),
            labels.max(),
            vectors.min(0),
            vectors.max(0),
        )
        block = (block_id, *zone_map, ids, labels, vectors.ravel())
        yield pa.RecordBatch.from_struct_array(pa.array([block], pa.struct(_BLOCKS)))


class _Lane:
    """A batch of queries, sorted to match the bit order of the ``readers`` bitmap."""

    def __init__(self, rows: pa.Table, same_label: bool):
        rows = rows.filter(pc.field("anchor_id").is_valid()).sort_by(
            [(name, "ascending") for name in _WINDOW]
        )
        self.number = rows["lane"][0].as_py()
        self.same_label = same_label
        self.vectors = _to_matrix(rows["vector"])
        (
            self.anchor_id,
            self.positive_id,
            self.label,
            self.floor,
            self.floor_id,
            self.ceiling,
        ) = (
            rows[name].to_numpy()[:, None].copy()
            for name in (*_WINDOW, "label", "floor", "floor_id", "ceiling")
        )

    def reaches_floor(
        self,
        scores: np.ndarray,
        ids: np.ndarray,
        rows: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Check whether each score meets the query's lower bound, breaking ties by id."""
        return (scores > self.floor[rows]) | (
            (scores == self.floor[rows]) & (ids <= self.floor_id[rows])
        )

    def overlaps(self, zone_maps: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """For each query and block, return whether the block may contain a match and its score bounds' midpoint."""
        sign_split = np.hstack(
            [np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)]
        )
        mins = _to_matrix(zone_maps["low"])
        maxs = _to_matrix(zone_maps["high"])
        lower = _products(sign_split, np.hstack([mins, maxs]))
        upper = _products(sign_split, np.hstack([maxs, mins]))
        min_label = zone_maps["low_label"].to_numpy()
        max_label = zone_maps["high_label"].to_numpy()
        if self.same_label:
            label_may_match = (min_label <= self.label) & (self.label <= max_label)
        else:
            label_may_match = (min_label != self.label) | (max_label != self.label)
        in_range = self.reaches_floor(upper, zone_maps["first_id"].to_numpy()) & (
            lower <= self.ceiling
        )
        return label_may_match & in_range, lower / 2 + upper / 2

    def matches(
        self,
        readers: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row id and score of each match between a block and the queries in ``readers``.

        Queries with the same anchor are adjacent. They share their inner products and a prefilter on the overall
        span of their score ranges, which rejects most scores once the lower bounds have been raised.
        """
        _, starts, counts = np.unique(
            self.anchor_id[readers], return_index=True, return_counts=True
        )
        products = _products(self.vectors[readers[starts]], vectors)
        low = np.minimum.reduceat(self.floor[readers], starts)
        high = np.maximum.reduceat(self.ceiling[readers], starts)
        anchor_idx, row_idx = np.divmod(
            np.flatnonzero((low <= products) & (products <= high)), len(ids)
        )

        repeats = counts[anchor_idx]
        query_offsets = np.arange(repeats.sum()) - np.repeat(
            np.cumsum(repeats) - repeats, repeats
        )
        anchor_idx = np.repeat(anchor_idx, repeats)
        row_idx = np.repeat(row_idx, repeats)
        query_idx = readers[starts[anchor_idx] + query_offsets]
        ids = ids[row_idx, None]
        labels = labels[row_idx, None]
        scores = products[anchor_idx, row_idx, None]
        is_match = self.reaches_floor(scores, ids, query_idx) & (
            scores <= self.ceiling[query_idx]
        )
        is_match &= ((labels == self.label[query_idx]) == self.same_label) & (
            ids != self.anchor_id[query_idx]
        )
        return query_idx[is_match.ravel()], ids[is_match], scores[is_match]


def _select_candidate_blocks(
    rows: pa.Table, same_label: bool, only_best: bool
) -> pa.Table:
    """Select the blocks in a page that each query must scan, or just its best candidate if ``only_best`` is set."""
    lane = _Lane(rows, same_label)
    zone_maps = rows.filter(pc.field("block").is_valid())
    bitmaps, best_priority, best_block = (
        [],
        np.full(len(lane.vectors), -inf),
        np.full(len(lane.vectors), -1),
    )
    for start in range(0, len(zone_maps), _ZONES_AT_ONCE):
        may_match, midpoint = lane.overlaps(zone_maps.slice(start, _ZONES_AT_ONCE))
        bitmaps += list(np.packbits(may_match.T, axis=1))
        priority = np.where(
            may_match, np.minimum(midpoint, 2.0 * lane.ceiling - midpoint), -inf
        )
        best_block = np.where(
            priority.max(1) > best_priority, start + priority.argmax(1), best_block
        )
        best_priority = np.maximum(best_priority, priority.max(1))
    if only_best:
        bitmaps = [
            np.packbits(best_block == block_idx) for block_idx in range(len(zone_maps))
        ]
    block_bitmaps = zip(
        zone_maps["shard"].to_pylist(), zone_maps["block"].to_pylist(), bitmaps
    )
    read_plan = [
        (lane.number, shard, block, bytes(bitmap))
        for shard, block, bitmap in block_bitmaps
        if bitmap.any()
    ]
    return pa.Table.from_struct_array(pa.array(read_plan, pa.struct(_READS)))


def _scan_blocks_top_k(rows: pa.Table, same_label: bool, keep: int) -> pa.Table:
    """Return each query's top ``keep`` rows in one shard, raising its lower bound once it has that many."""
    lane = _Lane(rows, same_label)
    blocks = rows.filter(pc.field("block").is_valid())
    top_scores = np.full((len(lane.vectors), keep), -_LARGEST)
    top_ids = np.zeros((len(lane.vectors), keep), np.int64)
    for bitmap, *block_data in zip(
        *(blocks[name] for name in ("readers", "ids", "labels", "vectors"))
    ):
        readers = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap.as_py(), np.uint8)))
        ids, labels, vectors = (values.values.to_numpy() for values in block_data)
        query_idx, ids, scores = lane.matches(
            readers, ids, labels, vectors.reshape(len(ids), -1)
        )

        matched_idx = np.unique(query_idx)
        query_idx = np.append(np.repeat(matched_idx, keep), query_idx)
        scores = np.append(top_scores[matched_idx], scores)
        ids = np.append(top_ids[matched_idx], ids)
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], matched_idx)[:, None] + np.arange(keep)
        ]
        top_scores[matched_idx], top_ids[matched_idx] = scores[top_idx], ids[top_idx]
        full_idx = matched_idx[top_scores[matched_idx, -1] > -_LARGEST]
        lane.floor[full_idx], lane.floor_id[full_idx] = (
            top_scores[full_idx, -1:],
            top_ids[full_idx, -1:],
        )

    has_result = top_scores > -_LARGEST
    columns = np.broadcast_arrays(lane.anchor_id, lane.positive_id, top_ids, top_scores)
    return pa.table([values[has_result] for values in columns], _FOUND)


def _apply_per_tile(
    queries: DataFrame,
    blocks: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to the query and block rows of each (``lane``, ``tile``) group."""
    # Tiles are expensive relative to their size, so assign them round-robin instead of coalescing or hashing them.
    n_tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task = pmod(F.hash("lane") + col("tile"), lit(n_tasks)).cast("int")
    rows = (
        queries.unionByName(blocks, allowMissingColumns=True)
        .withColumn("task", task)
        .repartitionById(n_tasks, "task")
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return func(tile)

    return rows.groupBy("task", "lane", "tile").applyInArrow(
        process_tile, from_arrow_schema(schema)
    )


@dataclass(frozen=True)
class BlockIndex:
    """Candidate vectors stored as a Parquet table with one row per block, in ``shards`` of consecutive blocks."""

    blocks: DataFrame
    shards: int

    @classmethod
    def write(
        cls, points: DataFrame, order: list[str], shards: int, block_rows: int
    ) -> "BlockIndex":
        """Sort the points and write them in blocks. Id is the last sort key so equal vectors can span partitions."""
        sorted_points = points.repartitionByRange(
            shards, *order, "vec_id"
        ).sortWithinPartitions(*order, "vec_id")
        partitioned = sorted_points.select(
            "vec_id", "label", "vector", spark_partition_id().alias("run")
        )
        blocks = materialize(
            partitioned.mapInArrow(
                partial(_split_into_blocks, block_rows=block_rows),
                from_arrow_schema(_BLOCKS),
            )
        )
        partition_id = shiftright("block", 32)
        n_partitions = (blocks.agg(F.max(partition_id)).first()[0] or 0) + 1
        return cls(
            blocks.withColumn("shard", floor(partition_id * shards / n_partitions)),
            shards,
        )

    def reads(
        self,
        queries: DataFrame,
        n_lanes: int,
        same_label: bool,
        only_best: bool = False,
    ) -> DataFrame:
        """Plan which blocks each lane must scan, and for which of its queries, using only the zone maps."""

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0).cast("long"), lit(count - 1)))

        zone_maps = self.blocks.select(
            "shard", *_ZONE, floor(col("shard") / _SHARDS_PER_PAGE).alias("tile")
        )
        page_queries = queries.withColumn(
            "tile", explode_range(ceil(self.shards / _SHARDS_PER_PAGE))
        )
        prune = partial(
            _select_candidate_blocks, same_label=same_label, only_best=only_best
        )
        return materialize(
            _apply_per_tile(
                page_queries,
                zone_maps.withColumn("lane", explode_range(n_lanes)),
                prune,
                _READS,
            )
        )

    def _best(
        self, queries: DataFrame, read_plan: DataFrame, same_label: bool, keep: int
    ) -> DataFrame:
        blocks = self.blocks.select("shard", "block", "ids", "labels", "vectors").join(
            read_plan, ["shard", "block"]
        )
        tiles = [
            df.withColumnRenamed("shard", "tile")
            for df in (read_plan.select("lane", "shard").distinct(), blocks)
        ]
        scan = partial(_scan_blocks_top_k, same_label=same_label, keep=keep)
        matches = _apply_per_tile(
            queries.join(tiles[0], "lane"), tiles[1], scan, _FOUND
        )
        rank = row_number().over(
            Window.partitionBy(_WINDOW).orderBy(desc("score"), "vec_id")
        )
        return matches.withColumn("rank", rank).where(col("rank") <= keep)

    def search(
        self, queries: DataFrame, n_lanes: int, same_label: bool, keep: int
    ) -> DataFrame:
        """Return each query's top ``keep`` rows scoring between ``floor`` and ``ceiling``, with their ``rank``.

        Each query first probes its best candidate blocks. If that yields ``keep`` rows, the lowest-ranked one
        becomes its new lower bound, which prunes most of the remaining blocks.
        """
        queries = queries.withColumn("floor_id", lit(_LARGEST))
        probe_hits = self._best(
            queries,
            self.reads(queries, n_lanes, same_label, only_best=True),
            same_label,
            keep,
        )
        lower_bounds = {
            "floor": coalesce("score", "floor"),
            "floor_id": coalesce("vec_id", "floor_id"),
        }
        narrowed = queries.join(
            probe_hits.where(col("rank") == keep), _WINDOW, "left"
        ).withColumns(lower_bounds)
        narrowed = materialize(narrowed.select(queries.columns))
        return self._best(
            narrowed, self.reads(narrowed, n_lanes, same_label), same_label, keep
        )


def _add_hilbert_keys(points: DataFrame) -> tuple[DataFrame, int]:
    """Zero-pad vectors to a common length and add their Hilbert key as ``curve``. Return the points and that length."""
    dim_ranges = (
        points.select(posexplode("vector"))
        .groupBy("pos")
        .agg(F.min("col"), F.max("col"))
        .collect()
    )
    _, mins, maxs = zip(*sorted(dim_ranges) or [(0, 0, 0)])
    if sum(max(-low, high) ** 2 for low, high in zip(mins, maxs)) >= _LARGEST:
        raise ValueError("Scores would not fit in 64 bits. Use a smaller scale.")
    origin = np.array(mins)
    width = np.array(maxs) - np.array(mins) + 1

    def compute_keys(vectors: pa.Array) -> pa.Array:
        cells = (
            np.clip(_to_matrix(vectors) - origin, 0, width - 1)
            * 2**_CURVE_BITS
            // width
        )
        return pa.array(hilbert_keys(cells), pa.binary())

    padded = concat(
        "vector", array_repeat(lit(0).cast("long"), len(mins) - size("vector"))
    )
    return points.withColumn("vector", padded).withColumn(
        "curve", arrow_udf(compute_keys, "binary")("vector")
    ), len(mins)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_rows: int = 256,
    shard_values: int = 1 << 22,
    lane_anchors: int = 2048,
) -> DataFrame:
    """Build training triples from rows of ``vec_id``, ``embedding`` and an integer ``label``.

    A score is the inner product of two vectors quantised at ``scale``. Rows are ranked by descending score, then by
    ascending id. An anchor's positives are the top ``positives`` other rows with the same label. For each positive,
    the result contains the top ``negatives`` rows with a different label whose score is within ``percent_range``
    (inclusive) of the positive's score, along with their ``rank``. If fewer rows qualify, all are returned. A positive
    with a score below 0 has no negatives.

    A shard holds about ``shard_values`` vector components, and a lane holds ``lane_anchors`` anchors. Like
    ``block_rows``, these settings only affect performance, never the result.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the smallest label and vector. Empty input gives empty output,
    and extra columns are only used to evaluate ``is_anchor``. Raises ``ValueError`` if scores could overflow at the
    given ``scale``.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    points, n_dims = _add_hilbert_keys(
        materialize(quantise_embeddings(embeddings, is_anchor, scale))
    )
    points = materialize(points)
    n_points, n_anchors = points.agg(F.count("*"), count_if("is_anchor")).first()
    n_shards = max(
        ceil(n_points * n_dims / shard_values), spark.sparkContext.defaultParallelism
    )
    n_lanes = max(ceil(n_anchors / lane_anchors), 1)

    def assign_anchor_lanes() -> DataFrame:
        """Assign nearby anchors to the same lane, since they mostly scan the same blocks."""
        order = ["label", "curve", "vec_id"]
        chunks = chunk_by_range(points.where(col("is_anchor")), [], order)
        indexed = add_row_index(chunks, ["is_anchor"], order, "place")
        lane = floor(col("place") / lane_anchors)
        return materialize(
            indexed.select(
                col("vec_id").alias("anchor_id"), "label", "vector", lane.alias("lane")
            )
        )

    # The search for positives uses a separate index, sorted by Hilbert key within each label.
    writers = (
        partial(BlockIndex.write, points, order, n_shards, block_rows)
        for order in (["label", "curve"], ["curve"])
    )
    anchors, label_index, curve_index = run_concurrently(
        spark, assign_anchor_lanes, *writers
    )

    unbounded_cols = {
        "positive_id": col("anchor_id"),
        "floor": lit(-_LARGEST),
        "ceiling": lit(_LARGEST),
    }
    pairs = label_index.search(
        anchors.withColumns(unbounded_cols), n_lanes, same_label=True, keep=positives
    )
    min_score, max_score = (
        col("score").cast("decimal(19, 0)") * percent / 100 for percent in percent_range
    )
    bounds = F.ceil(min_score).cast("long").alias("floor"), floor(max_score).cast(
        "long"
    ).alias("ceiling")
    queries = materialize(
        pairs.select(
            "anchor_id",
            col("vec_id").alias("positive_id"),
            col("score").alias("positive_score"),
            *bounds,
        )
        .where(col("floor") <= col("ceiling"))
        .join(anchors, "anchor_id")
    )
    hard_negatives = curve_index.search(
        queries.drop("positive_score"), n_lanes, same_label=False, keep=negatives
    )
    return hard_negatives.join(
        queries.select(*_WINDOW, "positive_score"), _WINDOW
    ).select(
        *_WINDOW,
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def write_triples(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write (anchor, positive, hard negative) triples, using every embedding as an anchor."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    mine_hard_negatives(embeddings, lit(True)).write.parquet(output)
