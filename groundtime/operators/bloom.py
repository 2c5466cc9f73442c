"""Bloom filters that prune a large table to a batch's keys at scan time, before any shuffle."""

import json
from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    call_function,
    col,
    from_json,
    get,
    getbit,
    inline,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

_NUM_HASHES = 3
_WORD_BITS = 64
# Cap the filter at 1 MB regardless of batch size. Beyond roughly a million keys, the false positive rate rises.
_MAX_WORDS = 1 << 17
_MIN_WORDS = 1 << 8
# With this fraction of bits set, the false positive rate is 0.1%.
_TARGET_FILL_RATIO = 0.1


def _compute_bit_positions(
    keys: Sequence[str], num_words: int
) -> list[tuple[Column, Column]]:
    """Return the word and bit index for each hash of a key. Halving ``num_words`` only drops the word index's top bit."""
    hashes = (xxhash64(lit(seed), *keys) for seed in range(_NUM_HASHES))
    positions = (
        (pmod(shiftright(h, 6), lit(num_words)), pmod(h, lit(_WORD_BITS)))
        for h in hashes
    )
    return [
        (word.cast("int").alias("_word"), bit.cast("int").alias("_bit"))
        for word, bit in positions
    ]


def may_share_key(batch: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches every row whose ``keys`` occur in ``batch``, with few false positives.

    Combines a min/max filter on each key column, which Spark pushes down to the scan, with a Bloom filter on the
    composite key. Matching is null-safe. The batch is read once, and the filtered rows must have the same key types.
    """
    probes = array(
        *(struct(*probe) for probe in _compute_bit_positions(keys, _MAX_WORDS))
    )
    bit_mask = call_function("shiftleft", lit(1).cast("long"), col("_bit"))
    key_stats = (
        struct(F.min(key), F.max(key), bool_or(isnull(key))).alias(key) for key in keys
    )
    summary = (
        batch.select(*keys, inline(probes))
        .groupBy("_word")
        .agg(bit_or(bit_mask).alias("_bits"), *key_stats)
    )
    arrow_summary = summary.toArrow()
    if not arrow_summary.num_rows:
        return lit(False)

    conditions = []
    for key in keys:
        mins, maxes, null_flags = arrow_summary[key].flatten()
        low, high = (
            lit(bound.as_py()).cast(batch.schema[key].dataType)
            for bound in (pc.min(mins), pc.max(maxes))
        )
        conditions.append(
            col(key).between(low, high)
            | (isnull(key) & lit(pc.any(null_flags).as_py()))
        )

    words = np.zeros(_MAX_WORDS, np.int64)
    words[arrow_summary["_word"].to_numpy()] = arrow_summary["_bits"].to_numpy()
    bits_set = int(np.unpackbits(words.view(np.uint8)).sum())
    while len(
        words
    ) > _MIN_WORDS and 2 * bits_set <= _TARGET_FILL_RATIO * _WORD_BITS * len(words):
        words = np.bitwise_or(*np.split(words, 2))
    bitmap = from_json(lit(json.dumps(words.tolist())), "array<long>")
    conditions += [
        getbit(get(bitmap, word), bit) == 1
        for word, bit in _compute_bit_positions(keys, len(words))
    ]
    return reduce(and_, conditions)


def split_by_bloom_filter(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may occur in ``batch`` and rows whose keys definitely do not.

    ``df`` is not shuffled, and rows with equal keys end up in the same output. Each output rescans ``df``.
    """
    key_hash = xxhash64(*keys)
    may_match = may_share_key(batch.select(key_hash.alias("_digest")), ["_digest"])
    hashed = df.withColumn("_digest", key_hash)
    return hashed.filter(may_match).drop("_digest"), hashed.filter(~may_match).drop(
        "_digest"
    )
