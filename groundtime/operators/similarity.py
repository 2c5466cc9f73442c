"""Set similarity join that matches each probe token set to one similar target set."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_size,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from groundtime.operators.joins import lookup_join, pair_up
from groundtime.operators.ordered import keep_first
from groundtime.runtime.scratch import materialize
from groundtime.runtime.workers import ship_package

# Two sets of Jaccard similarity 0.85 share a band with probability 0.997. The exact join finds those that do not.
NUM_BANDS = 12
HASHES_PER_BAND = 6
# Tolerance applied to every bound, so that rounding cannot drop a pair that lies exactly on the threshold.
_EPSILON = 1e-9


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def _add_minhash_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a ``bands`` column with each set's MinHash band keys."""
    rng = np.random.default_rng(0)
    multipliers, offsets = rng.integers(
        1 << 64, size=(2, NUM_BANDS * HASHES_PER_BAND), dtype=np.uint64
    ) | np.uint64(1)
    for batch in batches:
        sizes = batch["tokens"].value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        tokens = batch["tokens"].flatten().to_numpy().view(np.uint64)
        minhashes = [
            np.minimum.reduceat(tokens * factor + offset, starts)
            for factor, offset in zip(multipliers, offsets)
        ]
        bands = (
            np.column_stack(minhashes)
            .reshape(-1, NUM_BANDS, HASHES_PER_BAND)
            .sum(axis=2)
        )
        yield batch.append_column("bands", _to_list_array(bands))


def _parity(tokens_col: str) -> Column:
    """Build a 128-bit parity bitmap, stored as two longs, in which each token flips one bit."""

    def flip_bit(bitmap: Column, token: Column) -> Column:
        return bitmap.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), pmod(token, 64).cast("int"))
        )

    upper = F.filter(tokens_col, lambda token: pmod(token, 128) >= 64)
    lower = F.filter(tokens_col, lambda token: pmod(token, 128) < 64)
    return array(
        *(aggregate(half, lit(0).cast("long"), flip_bit) for half in (upper, lower))
    )


def _explode_lsh_buckets(token_sets: DataFrame, side: str) -> DataFrame:
    """Return one row per set and band, with the band's LSH ``bucket``."""
    token_sets = token_sets.withColumn("parity", _parity("tokens"))
    schema = StructType([*token_sets.schema]).add("bands", ArrayType(LongType()))
    ship_package(token_sets.sparkSession)
    return token_sets.mapInArrow(_add_minhash_bands, schema).select(
        col("id").alias(side),
        array_size("tokens").alias(f"{side}_size"),
        col("parity").alias(f"{side}_parity"),
        explode("bands").alias("bucket"),
    )


def find_prefix_candidates(
    probes: DataFrame, targets: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return candidate probe-target pairs, including every pair with Jaccard similarity of at least ``threshold``.

    Prefix filter: with tokens sorted by ascending frequency, two similar sets share a token in a short prefix of each.
    Positional filter: their overlap cannot exceed the tokens remaining in either set (``left``) from the first shared
    token on, which bounds both their sizes and that token's positions. Targets are grouped by token, size and position,
    and the bound is checked once per group, so large groups that share only a little boilerplate are never paired.
    """
    token_sets = probes.withColumn("is_target", lit(False)).unionByName(
        targets.withColumn("is_target", lit(True))
    )
    occurrences = token_sets.select("id", "is_target", explode("tokens").alias("token"))
    size = col("size")
    prefix = F.slice(
        "tokens", 1, (size - ceil(size * (threshold - _EPSILON)) + 1).cast("int")
    )
    prefixes = materialize(
        lookup_join(
            occurrences, occurrences.groupBy("token").count(), ["token"], "inner"
        )
        .groupBy("id", "is_target")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("tokens")
        )
        .withColumns({"size": array_size("tokens"), "parity": _parity("tokens")})
        .select(
            "id",
            "is_target",
            "size",
            "parity",
            posexplode(prefix).alias("position", "token"),
        )
        .select(
            "is_target",
            "token",
            "id",
            "size",
            "parity",
            (size - col("position")).alias("left"),
        )
    )
    probe_tokens = prefixes.filter(~col("is_target")).drop("is_target")
    probe_tokens = probe_tokens.toDF(
        "token", "probe", "probe_size", "probe_parity", "probe_left"
    )
    target_tokens = prefixes.filter(col("is_target")).drop("is_target")
    target_tokens = target_tokens.toDF(
        "token", "partner", "partner_size", "partner_parity", "partner_left"
    )

    group_keys = ["token", "partner_size", "partner_left"]
    min_overlap = (col("probe_size") + col("partner_size")) * (
        threshold / (1 + threshold) - _EPSILON
    )
    candidate_groups = materialize(
        pair_up(
            probe_tokens, target_tokens.select(group_keys).distinct(), ["token"]
        ).filter(least("probe_left", "partner_left") >= min_overlap)
    )
    return pair_up(candidate_groups, target_tokens, group_keys)


def _passes_bitmap_filter(threshold: float) -> Column:
    """Return whether a pair can reach ``threshold``, with no false negatives.

    The Hamming distance between two parity bitmaps is a lower bound on the number of tokens in which the sets differ.
    """
    upper, lower = (
        bit_count(get("probe_parity", n).bitwiseXOR(get("partner_parity", n)))
        for n in (0, 1)
    )
    total_size = col("probe_size") + col("partner_size")
    return upper + lower <= total_size * ((1 - threshold) / (1 + threshold) + _EPSILON)


def _select_best_matches(
    candidates: DataFrame, token_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return each probe's most similar candidate, if it meets ``threshold``.

    The bitmap filter is pushed down into the join that generates the candidates.
    """
    pairs = (
        candidates.filter(_passes_bitmap_filter(threshold))
        .select("probe", "partner")
        .distinct()
    )
    tokens = token_sets.select("id", "tokens")
    overlap = array_size(array_intersect("own", "theirs"))
    similarity = overlap / (array_size("own") + array_size("theirs") - overlap)
    scored = (
        pairs.join(tokens.toDF("partner", "theirs"), "partner")
        .join(tokens.toDF("probe", "own"), "probe")
        .select("probe", "partner", similarity.alias("similarity"))
    )
    return keep_first(scored, ["probe"], [-col("similarity"), "partner"]).filter(
        col("similarity") >= threshold
    )


def find_similar_matches(df: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Match each non-target row of ``(id, tokens, is_target)`` to a similar target, returned as ``partner``.

    ``similarity`` is the exact Jaccard similarity, never below ``threshold``. Every row with a qualifying
    target is matched, though not always to the most similar one.

    Identical sets are deduplicated before the search. Since any qualifying match is acceptable, each set is first
    compared with one representative of each of its MinHash buckets, which matches nearly all sets in large buckets.
    Unmatched sets fall back to ``find_prefix_candidates``, which has no false negatives.
    """
    hashed_tokens = sort_array(
        array_distinct(transform("tokens", lambda token: xxhash64(token)))
    )
    df = materialize(df.withColumn("tokens", hashed_tokens)).filter(
        array_size("tokens") > 0
    )
    # The leading hash avoids comparing whole sets in the sort aggregate.
    distinct_sets = df.groupBy(
        xxhash64("tokens").alias("hash"), "is_target", "tokens"
    ).agg(F.min("id").alias("id"))
    token_sets = materialize(distinct_sets.drop("hash"))
    probes = token_sets.filter(~col("is_target"))
    targets = token_sets.filter(col("is_target"))

    target_buckets = _explode_lsh_buckets(targets, "partner")
    representatives = keep_first(
        target_buckets, ["bucket"], [xxhash64("bucket", "partner")]
    )
    lsh_candidates = lookup_join(
        _explode_lsh_buckets(probes, "probe"), representatives, ["bucket"], "inner"
    )
    lsh_matches = materialize(
        _select_best_matches(lsh_candidates, token_sets, threshold)
    )

    unmatched = probes.join(
        lsh_matches.withColumnRenamed("probe", "id"), "id", "left_anti"
    )
    matches = lsh_matches.unionByName(
        _select_best_matches(
            find_prefix_candidates(unmatched, targets, threshold), token_sets, threshold
        )
    )

    set_matches = matches.join(
        probes.select(col("id").alias("probe"), "tokens"), "probe"
    )
    return lookup_join(
        df.filter(~col("is_target")), set_matches, ["tokens"], "inner"
    ).select("id", "partner", "similarity")
