"""Detect benchmark contamination in a corpus with a prefix-filtered containment join.

Each benchmark item is split into sliding *windows* of words, each represented by its shingles. Any passage that meets
the containment threshold must include one of the window's rarest shingles (its *prefix*), so only those are joined to
the corpus (Chaudhuri, Ganti and Kaushik, 2006). This keeps common phrases out of the join keys. Each match gives a
candidate start position; if the window is in bounds there, containment is verified against the actual words.

The corpus is scanned once. Tasks use a size-capped Bloom filter to emit only the *candidate spans* that could contain
a window. A benchmark too large for the filter causes more false positives but no false negatives.
"""

import string
from collections.abc import Mapping
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    asc_nulls_first,
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
    zip_with,
)

from groundtime.llm.texts import TokenizedTexts, text_udf
from groundtime.operators.joins import lookup_join, pair_up
from groundtime.runtime.scratch import materialize

SHINGLE_WORDS = 3

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_FILTER_BITS_PER_WINDOW = 256
_MOST_FILTER_BITS = 1 << 27


def _bloom_bit_indices(words: TokenizedTexts, width: int, bits: int) -> np.ndarray:
    return (words.shingle_hashes(width) % np.uint64(bits)).view(np.int64)


def _item_bit_indices(texts: pa.Array, window_words: int, bits: int) -> pa.Array:
    """Return the Bloom filter bit indices of each item's shingles."""
    words = TokenizedTexts(pc.ascii_lower(texts), _SEPARATORS)
    widths = np.minimum(words.counts, min(SHINGLE_WORDS, window_words)).tolist()
    bit_indices = {
        width: _bloom_bit_indices(words, width, bits) for width in set(widths)
    }
    spans = zip(widths, words.bounds[:-1], words.bounds[1:])
    return pa.array(
        [
            bit_indices[width][start:stop][: stop - start - width + 1]
            for width, start, stop in spans
        ]
    )


def _build_bloom_filter(
    benchmark_df: DataFrame, window_words: int, n_windows: int
) -> np.ndarray:
    """Build a Bloom filter of the benchmark's shingles, capped at ``_MOST_FILTER_BITS`` bits."""
    bits = min(_FILTER_BITS_PER_WINDOW * max(n_windows, 1), _MOST_FILTER_BITS)
    bit_indices_udf = text_udf(
        benchmark_df.sparkSession,
        partial(_item_bit_indices, window_words=window_words, bits=bits),
        "array<long>",
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (col("slot") % 64).cast("int")
    )
    nonzero_blocks = (
        benchmark_df.select(bit_indices_udf("text").alias("slots"))
        .select(explode("slots").alias("slot"))
        .groupBy(shiftright("slot", 6).alias("block"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(bits // 64, np.int64)
    blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return blocks


def _find_candidate_spans(
    texts: pa.Array, bloom: Broadcast, needed: Mapping[int, int]
) -> pa.Array:
    """Return each text's word count and the word spans that could contain a benchmark window.

    ``needed`` maps each window length to the minimum number of matching shingles. It acts as a length filter: a span
    with fewer Bloom filter hits cannot contain the window.
    """
    words = TokenizedTexts(pc.ascii_lower(texts), _SEPARATORS)
    cumulative_hits = {}
    for width in {min(length, SHINGLE_WORDS) for length in needed}:
        bit_indices = _bloom_bit_indices(words, width, 64 * len(bloom.value))
        cumulative_hits[width] = np.concatenate(
            [[0], np.cumsum(bloom.value[bit_indices >> 6] >> (bit_indices & 63) & 1)]
        )

    is_candidate = np.zeros(len(words.ids), bool)
    for length, min_matches in needed.items():
        width = min(length, SHINGLE_WORDS)
        n_shingles = length - width + 1
        is_window_start = words.remaining >= length
        window_hits = (
            cumulative_hits[width][n_shingles:] - cumulative_hits[width][:-n_shingles]
        )
        is_window_start[: len(window_hits)] &= window_hits >= min_matches
        is_candidate |= words.covered(is_window_start, length)

    positions = np.flatnonzero(is_candidate)
    text_indices = words.owner[positions]
    span_starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1) | (np.diff(text_indices, prepend=-1) > 0)
    )
    span_words = pa.ListArray.from_arrays(
        np.append(span_starts, len(positions)),
        words.vocabulary.take(words.ids[positions]).cast(pa.string()),
    )
    spans = pa.StructArray.from_arrays(
        [positions[span_starts] - words.bounds[text_indices[span_starts]], span_words],
        ["origin", "words"],
    )
    spans_per_text = pa.ListArray.from_arrays(
        np.searchsorted(text_indices[span_starts], np.arange(len(texts) + 1)), spans
    )
    return pa.StructArray.from_arrays(
        [words.counts, spans_per_text], ["n_words", "stretches"]
    )


def _shingles(words: Column, width: Column) -> Column:
    """Return the ``width``-word shingles of ``words`` in order. The array must have at least ``width`` elements."""
    starts = sequence(lit(1), size(words) - width + 1)
    return transform(
        starts, lambda start: array_join(F.slice(words, start, width), " ")
    )


def _find_window_matches(
    spans_df: DataFrame, windows_df: DataFrame, needed: Mapping[int, int]
) -> DataFrame:
    """Return the ``row`` and ``first_word`` position of every ``window`` match within the candidate spans."""
    length = size("window")
    width = least(length, lit(SHINGLE_WORDS))
    min_matches = lit(
        [needed.get(n_words, 0) for n_words in range(max(needed, default=0) + 1)]
    )[length]

    widths = lit(sorted({min(n_words, SHINGLE_WORDS) for n_words in needed})).cast(
        "array<int>"
    )
    span_shingles_df = (
        spans_df.select(
            "*", size("words").alias("room"), explode(widths).alias("width")
        )
        .filter(col("room") >= col("width"))
        .select(
            "row",
            "origin",
            "room",
            posexplode(_shingles(col("words"), col("width"))).alias("at", "shingle"),
        )
    )
    window_shingles_df = windows_df.select(
        "*", posexplode(_shingles(col("window"), width)).alias("offset", "shingle")
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    prefixes_df = materialize(
        lookup_join(
            window_shingles_df, span_shingles_df.groupBy("shingle").count(), ["shingle"]
        )
        .withColumn("rank", row_number().over(by_frequency))
        .filter(
            (col("rank") <= (length - width + 1) - min_matches + 1) & isnotnull("count")
        )
        .select("shingle", *windows_df.columns, "offset")
    )

    positional_matches = zip_with(
        _shingles(col("passage"), width),
        _shingles(col("window"), width),
        lambda a, b: a == b,
    )
    return (
        span_shingles_df.join(prefixes_df, "shingle")
        .withColumn("begin", col("at") - col("offset"))
        .filter((col("begin") >= 0) & (col("begin") + length <= col("room")))
        .join(spans_df, ["row", "origin"])
        .withColumn("passage", F.slice("words", col("begin") + 1, length))
        .filter(size(array_remove(positional_matches, False)) >= min_matches)
        .select(
            "row",
            (col("origin") + col("begin")).alias("first_word"),
            *windows_df.columns,
        )
    )


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Return each document's ``n_words``, zero-based matched word positions (``hit_words``) and matched ``item_ids``.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. It matches an equally long
    passage if at least a ``containment`` fraction of its shingles match by position; 1 requires an exact match.

    Null or empty texts in either input have no words and never match. Long texts are not truncated. Each row of
    ``docs_df`` produces one output row, even with a null or duplicate id; ``text_hash`` distinguishes such rows.
    Duplicate items count once. Items with a null id contribute to ``hit_words`` but not ``item_ids``. An empty
    benchmark matches nothing, an empty corpus returns no rows, and extra columns are ignored.
    """
    if not 0 < containment <= 1 or window_words < 1:
        raise ValueError(
            "The containment must be above 0 and at most 1, and a window needs a word."
        )
    spark = docs_df.sparkSession
    lowercase_text = translate(
        make_valid_utf8("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    item_windows_df = materialize(
        benchmark_df.select(
            "item_id", regexp_extract_all(lowercase_text, lit(_WORD), 0).alias("words")
        )
        .filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .select("item_id", F.slice("words", "start", window_words).alias("window"))
        .distinct()
    )

    counts_by_length = dict(item_windows_df.groupBy(size("window")).count().collect())
    min_matches_by_length = {
        length: ceil(round(containment * max(length - SHINGLE_WORDS + 1, 1), 9))
        for length in counts_by_length
    }
    bloom = spark.sparkContext.broadcast(
        _build_bloom_filter(benchmark_df, window_words, sum(counts_by_length.values()))
    )
    scan_udf = text_udf(
        spark,
        partial(_find_candidate_spans, bloom=bloom, needed=min_matches_by_length),
        "n_words long, stretches array<struct<origin long, words array<string>>>",
    )
    scanned_df = materialize(
        docs_df.select(_row_key().alias("key"), scan_udf("text").alias("scan")).select(
            monotonically_increasing_id().alias("row"), "key.*", "scan.*"
        )
    )

    # Windows that belong to the same set of items, such as those from a shared instruction, get the same hash key.
    item_set_hash = struct(
        *(bit_xor(xxhash64(lit(seed), "item_id")) for seed in range(2))
    ).alias("item_set")
    windows_df = materialize(item_windows_df.groupBy("window").agg(item_set_hash))
    matches_df = _find_window_matches(
        scanned_df.select("row", inline("stretches")), windows_df, min_matches_by_length
    )
    matched_positions = sequence("first_word", col("first_word") + size("window") - 1)
    hit_words = sort_array(
        array_distinct(flatten(collect_set(matched_positions)))
    ).alias("hit_words")
    hits_df = materialize(
        matches_df.groupBy("row").agg(
            hit_words, collect_set("item_set").alias("item_sets")
        )
    )

    set_members_df = materialize(
        lookup_join(item_windows_df, windows_df, ["window"], "inner")
        .select("item_set", "item_id")
        .distinct()
    )
    doc_item_pairs_df = pair_up(
        hits_df.select("row", explode("item_sets").alias("item_set")),
        set_members_df,
        ["item_set"],
    )
    matched_items_df = doc_item_pairs_df.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        scanned_df.join(hits_df, "row", "left")
        .join(matched_items_df, "row", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            coalesce("hit_words", array()).alias("hit_words"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Drop documents with any ``find_contamination`` match, preserving all input columns."""
    contamination_df = find_contamination(
        docs_df, benchmark_df, window_words, containment
    )
    # Materializing gives Spark the keys' size, so it can broadcast them when small and avoid shuffling the corpus.
    contaminated_keys_df = materialize(
        contamination_df.filter(size("hit_words") > 0).select(
            struct("doc_id", "text_hash").alias("key")
        )
    )
    keyed_df = docs_df.select(_row_key().alias("key"), struct("*").alias("row"))
    return keyed_df.join(contaminated_keys_df, "key", "left_anti").select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match a ten-word benchmark window, and hash the matched item ids."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def write_decontaminated(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the documents that contain no benchmark passages."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    drop_contaminated(docs_df, benchmark_df).write.parquet(output)
