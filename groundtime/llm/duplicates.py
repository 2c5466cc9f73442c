"""Find near-duplicate documents with an exact Jaccard similarity join on word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis (2012). With shingles sorted by ascending
frequency, two similar sets must share one of their first few shingles (the *prefix*). Texts with the same size
and prefix have the same candidates, so they are grouped, filters are applied to pairs of groups, and only the
members of the remaining pairs are compared. The job has five steps:

1. Filter out texts with too many unique shingles (found in no other text) to reach the similarity threshold.
2. Sort the shingles of the remaining texts by frequency, and group the texts by size and prefix.
3. Compare each group with the most central text that shares a prefix shingle. This collects many near
   duplicates into one *star* cluster with a linear number of comparisons.
4. Compare all remaining candidate pairs in different stars, after pruning them by their parity bitmaps.
5. Compute the connected components of the stars.

A candidate pair is dropped only if a bound rules it out or its two texts are already connected. Shingles are
compared by 64-bit hashes and texts by 128-bit digests.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from groundtime.llm.texts import TokenizedTexts, text_udf
from groundtime.operators.graph import connected_components
from groundtime.operators.joins import lookup_join, pair_up
from groundtime.runtime.scratch import materialize, new_scratch_path, scratch_scope

# Number of salt buckets used when joining groups that share a prefix shingle.
_LANES = 32
# Maximum number of rows (64-bit blocks) in the broadcast Bloom filter of candidate texts.
_FILTER_BLOCKS = 1 << 21
# Number of 64-bit words in a parity bitmap.
_PARITY_WORDS = 8
_SET_TYPE = "size long, shingles array<long>"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files once its table is written, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _text_digest() -> Column:
    """Return the first 128 bits of the SHA-256 of ``text`` as a collision-resistant identifier."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def _shingle_sets(texts: pa.Array, width: int, share: float) -> pa.Array:
    """Return each text's distinct shingle count and its shingle hashes in the lowest ``share`` of the hash range."""
    tokenized = TokenizedTexts(pc.ascii_lower(texts))
    hashes = tokenized.shingle_hashes(width)
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    sizes, sampled_hashes = [], []
    for start, stop in pairwise(tokenized.bounds.tolist()):
        sorted_hashes = np.sort(hashes[start:stop][: max(stop - start - width + 1, 1)])
        distinct = np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )
        sizes.append(len(distinct))
        sampled_hashes.append(
            distinct[: distinct.searchsorted(max_hash, "right")].view(np.int64)
        )
    columns = [
        pa.array(sizes, pa.int64()),
        pa.array(sampled_hashes, pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(columns, ["size", "shingles"])


def _max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    return floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )


def _find_candidate_texts(scanned_docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``digest`` and one document id (``holder``) for each text that may have a near duplicate.

    A text with more unique shingles than the threshold allows cannot match. ``scanned_docs`` has only a sample of
    the shingles, but sampling is consistent across texts, so the unique count is a lower bound and no match is lost.
    """
    tagged_docs = scanned_docs.withColumn("tag", xxhash64("digest"))
    unique_counts = (
        tagged_docs.select("tag", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("tag").alias("tag"), F.max("tag").alias("last_tag"))
        .filter(col("tag") == col("last_tag"))
        .groupBy("tag")
        .agg(count("*").alias("n_own"))
    )
    texts = (
        tagged_docs.filter(col("size") > 0)
        .groupBy("tag", "digest", "size")
        .agg(F.min(coalesce("doc_id", lit(0))).alias("holder"))
        .groupBy("tag")
        .agg(
            F.max("size").alias("size"),
            collect_list(struct("digest", "holder")).alias("texts"),
        )
    )
    # A hash collision on the 64-bit tag merges the counts of different texts, so keep all of them as candidates.
    is_candidate = (
        coalesce("n_own", lit(0)) <= _max_missing_shingles(col("size"), threshold)
    ) | (F.size("texts") > 1)
    return (
        texts.join(unique_counts, "tag", "left")
        .filter(is_candidate)
        .select(inline("texts"))
    )


def _build_key_bloom_filter(df: DataFrame, *key: str) -> tuple[DataFrame, Column]:
    """Return a size-bounded Bloom filter of the keys in ``df`` and a join condition that may give false positives."""
    block = pmod(xxhash64(*key), lit(_FILTER_BLOCKS))
    bit = call_function("shiftleft", lit(1).cast("long"), pmod(F.hash(*key), lit(64)))
    bloom = df.groupBy(block.alias("block")).agg(bit_or(bit).alias("bits"))
    return broadcast(bloom), (block == col("block")) & (
        col("bits").bitwiseAND(bit) != 0
    )


def _fetch_candidate_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row of ``texts`` for each of the ``candidates``.

    A size-bounded Bloom filter removes most other texts before the join. As it saturates, more rows are shuffled.
    """
    return (
        texts.withColumn("holder", coalesce("doc_id", lit(0)))
        .join(*_build_key_bloom_filter(candidates, "digest", "holder"), "left_semi")
        .join(candidates, ["digest", "holder"], "left_semi")
        .dropDuplicates(["digest", "holder"])
    )


def _order_by_rarity(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Sort each set's ``shared`` shingles by ascending frequency and add its ``prefix``, ``group`` and ``rank``.

    Shingles unique to a set sort first but cannot match, so only their count is kept. The most central text,
    whose rarest shingle has the highest frequency, gets the lowest rank. The ``sketch`` column contains a
    parity bitmap in which every shared shingle flips one bit.
    """
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("shingle", lit(64)).cast("int")
    )
    word = pmod(shiftright("shingle", 6), lit(_PARITY_WORDS))
    parity = array(
        *(bit_xor(when(word == i, bit).otherwise(0)) for i in range(_PARITY_WORDS))
    ).alias("parity")
    postings = shingle_sets.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    max_missing = _max_missing_shingles(col("size"), threshold)
    min_frequency = when(col("n_own") == 0, col("ordered")[0]["count"]).otherwise(1)
    return (
        postings.join(frequencies, "shingle")
        .groupBy("node", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle"))).alias("ordered"),
            parity,
        )
        .withColumn("n_own", col("size") - F.size("ordered"))
        .filter(col("n_own") <= max_missing)
        .select(
            "node",
            "size",
            "n_own",
            col("ordered.shingle").alias("shared"),
            F.slice(
                "ordered.shingle", 1, (max_missing + 1 - col("n_own")).cast("int")
            ).alias("prefix"),
            struct((-min_frequency).alias("rarity"), "n_own", "node").alias("rank"),
            struct("size", "n_own", "parity").alias("sketch"),
        )
        .withColumn("group", unhex(md5(to_json(struct("size", "prefix")))))
    )


def _build_prefix_index(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle, including the group's lowest ``rank``.

    If a shingle is the first that two sets share, their overlap is at most the number of shingles from that position
    on. This gives ``reach``, the maximum size of a matching set, which combines the length and positional filters.
    """
    max_overlap = col("size") - col("n_own") - col("position")
    max_size = floor(
        max_overlap
        * (threshold.numerator + threshold.denominator)
        / threshold.numerator
    ) - col("size")
    return (
        members.groupBy("group", "size", "n_own", "prefix")
        .agg(F.min("rank").alias("rank"))
        .select(
            "group",
            "size",
            "n_own",
            "rank",
            posexplode("prefix").alias("position", "shingle"),
        )
        .select("shingle", "group", "rank", "size", max_size.alias("reach"))
    )


def _passes_similarity_bound(threshold: Fraction) -> Column:
    """Check whether a pair can still reach the threshold, with no false negatives.

    The symmetric difference is at least both unique shingle counts plus the Hamming distance of the parity bitmaps.
    """
    left, right = col("sketch_a"), col("sketch_b")
    bit_diffs = (
        bit_count(left["parity"][i].bitwiseXOR(right["parity"][i]))
        for i in range(_PARITY_WORDS)
    )
    scaled_min_diff = sum(bit_diffs, left["n_own"] + right["n_own"]) * (
        threshold.denominator + threshold.numerator
    )
    return scaled_min_diff <= (left["size"] + right["size"]) * (
        threshold.denominator - threshold.numerator
    )


def _verified(pairs: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the node pairs ``(a, b)`` that meet the threshold, with their ``similarity`` and the ``rank`` of ``b``."""
    left = members.select(
        col("node").alias("a"),
        col("size").alias("size_a"),
        col("shared").alias("shared_a"),
    )
    right = members.select(col("node").alias("b"), "size", "shared", "rank")
    overlap = F.size(array_intersect("shared_a", "shared")).cast("long")
    total_size = col("size_a") + col("size")
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .filter(
            overlap * (threshold.numerator + threshold.denominator)
            >= total_size * threshold.numerator
        )
        .select(
            "a", "b", "rank", (overlap / (total_size - overlap)).alias("similarity")
        )
    )


def _star_candidates(index: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each text with the most central text in its group and for each of its prefix shingles."""
    centres = index.groupBy("shingle").agg(
        F.min(struct("rank", "size", "reach")).alias("centre")
    )
    within_size_bounds = (col("size") <= col("centre.reach")) & (
        col("centre.size") <= col("reach")
    )
    candidate_nodes = array_compact(
        array("rank.node", when(within_size_bounds, col("centre.rank.node")))
    )
    return (
        lookup_join(index, centres, ["shingle"], "inner")
        .select("group", explode(candidate_nodes).alias("b"))
        .distinct()
        .join(members.select("group", col("node").alias("a")), "group")
        .filter(col("a") != col("b"))
        .select("a", "b")
    )


def _remaining_candidates(
    index: DataFrame, star_members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs in different stars whose groups share a prefix shingle and satisfy both size bounds.

    One side always comes from outside a shingle's largest star, so pairs within that star are never generated. The
    bounds are checked on each shingle's distinct ``shape`` values (size, reach and salt) before entries are joined.
    """
    group_star_key = struct("group", "star")
    entries = index.join(star_members.select("group", "star").distinct(), "group")
    multi_star_shingles = (
        entries.groupBy("shingle", "star")
        .count()
        .groupBy("shingle")
        .agg(
            count("*").alias("stars"),
            F.max(struct("count", "star"))["star"].alias("largest"),
        )
        .filter(col("stars") > 1)
    )
    salted_key = struct(
        "size", "reach", pmod(xxhash64("group"), lit(_LANES)).alias("lane")
    )
    entries = materialize(
        lookup_join(entries, multi_star_shingles, ["shingle"], "inner").select(
            "shingle",
            group_star_key.alias("cell"),
            salted_key.alias("shape"),
            (col("star") != col("largest")).alias("outside"),
        )
    )

    probe_entries = entries.filter(col("outside")).select(
        "shingle", col("cell").alias("outsider"), "shape.size", "shape.reach"
    )
    key_pairs = (
        probe_entries.join(entries.select("shingle", "shape").distinct(), "shingle")
        .filter(
            (col("size") <= col("shape.reach")) & (col("shape.size") <= col("reach"))
        )
        .join(entries, ["shingle", "shape"])
        .filter(col("outsider.star") != col("cell.star"))
        .select(
            least("outsider", "cell").alias("one"),
            greatest("outsider", "cell").alias("other"),
        )
        .distinct()
    )
    left, right = (
        star_members.select(
            group_star_key.alias(key_col),
            col("node").alias(side),
            col("sketch").alias(f"sketch_{side}"),
        )
        for key_col, side in (("one", "a"), ("other", "b"))
    )
    pairs = pair_up(pair_up(materialize(key_pairs), left, ["one"]), right, ["other"])
    return pairs.filter(_passes_similarity_bound(threshold)).select("a", "b")


def _cluster_similar_sets(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected ``component`` of every ``node`` in ``shingle_sets`` that has a candidate match."""
    members = materialize(_order_by_rarity(shingle_sets, threshold))
    index = materialize(_build_prefix_index(members, threshold))

    star_edges = materialize(
        _verified(_star_candidates(index, members), members, threshold).drop(
            "similarity"
        )
    )
    hubs = star_edges.groupBy(col("a").alias("node")).agg(
        F.min("rank")["node"].alias("hub")
    )
    star_members = materialize(
        members.join(hubs, "node", "left").select(
            "node", "group", "sketch", coalesce("hub", "node").alias("star")
        )
    )

    remaining_edges = _verified(
        _remaining_candidates(index, star_members, threshold), members, threshold
    )
    edges = star_edges.unionByName(remaining_edges.drop("similarity"))
    cross_star_edges = (
        edges.join(
            star_members.select(col("node").alias("a"), col("star").alias("one")), "a"
        )
        .join(
            star_members.select(col("node").alias("b"), col("star").alias("other")), "b"
        )
        .filter(col("one") != col("other"))
        .select(col("one").alias("a"), col("other").alias("b"))
    )
    components = connected_components(cross_star_edges).withColumnRenamed(
        "node", "star"
    )
    return lookup_join(star_members, components, ["star"]).select(
        "node", coalesce("component", "star").alias("component")
    )


def _threshold_fraction(similarity: float) -> Fraction:
    """Validate the similarity threshold and convert it to a fraction so that comparisons use integer arithmetic."""
    threshold = Fraction(similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    return threshold


def _scan_documents(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return every document's ``digest`` and ``size``, and the shingle sets of candidate texts with ``node`` ids."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    # Sampling twice the fraction that may be missing is enough to rule out texts with over half their shingles unique.
    shingle_fns = (
        partial(_shingle_sets, width=shingle_words, share=share)
        for share in (max(2 * (1 - threshold), 0.05), 1)
    )
    sampled_shingles_udf, all_shingles_udf = (
        text_udf(docs.sparkSession, fn, _SET_TYPE) for fn in shingle_fns
    )
    texts = docs.select("doc_id", "text", _text_digest().alias("digest"))
    scanned_docs = materialize(
        texts.withColumn("set", sampled_shingles_udf("text")).select(
            "doc_id", "digest", "set.*"
        )
    )
    shingle_sets = materialize(
        _fetch_candidate_texts(
            texts, materialize(_find_candidate_texts(scanned_docs, threshold))
        )
        .withColumn("set", all_shingles_udf("text"))
        .select(monotonically_increasing_id().alias("node"), "digest", "set.*")
    )
    return scanned_docs.drop("shingles"), shingle_sets


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Assign each document a ``component_id``: the smallest id in its connected component of similar documents.

    A document's set contains its distinct shingles of ``shingle_words`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text is one shingle. Two documents are linked if their Jaccard similarity is greater than
    or equal to ``similarity``. The result also has ``n_shingles``, ``component_size`` in rows, the text's
    ``digest``, and ``representative``, which flags the component's first document by id and digest.

    A null, empty or blank text has an empty set and matches nothing; long texts are not truncated. There is one
    output row per input row. Rows with the same id are linked only if their texts match, and ``component_id`` is
    null only if all ids in the component are null. Empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    threshold = _threshold_fraction(similarity)
    output_path = new_scratch_path(spark)
    with scratch_scope(spark), _eager_shuffle_cleanup(spark):
        scanned_docs, shingle_sets = _scan_documents(docs, shingle_words, threshold)
        clustered = materialize(
            shingle_sets.join(
                _cluster_similar_sets(shingle_sets, threshold), "node"
            ).select("digest", "component")
        )

        # Exact duplicates of an unclustered text also form a component, unless the text is empty.
        component_key = struct(
            "component",
            when(isnull("component"), col("digest")).alias("digest"),
            when(col("size") == 0, col("doc_id")).alias("doc_id"),
        )
        sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "digest")
        rows = scanned_docs.join(clustered, "digest", "left").select(
            "doc_id", "digest", "size", component_key.alias("family")
        )
        component_stats = rows.groupBy("family").agg(
            F.min(sort_key).alias("first"), count("*").alias("component_size")
        )
        components = lookup_join(rows, component_stats, ["family"], "inner").select(
            "doc_id",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
            "component_size",
            (sort_key == col("first")).alias("representative"),
            "digest",
        )
        return materialize(components, output_path)


class SimilarityJoinResult(NamedTuple):
    """``links`` has ``digest``, ``other_digest`` and ``similarity``; ``membership`` has ``doc_id`` and ``digest``."""

    links: DataFrame
    membership: DataFrame


def find_similar_texts(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> SimilarityJoinResult:
    """Return each similar pair of distinct texts once, along with the text digest of each input row.

    Shingling, matching and edge cases are the same as in ``near_duplicate_components``. Prefer that function for
    clustering: mutually similar texts produce a quadratic number of pairs, and only this function enumerates them.
    """
    spark = docs.sparkSession
    threshold = _threshold_fraction(similarity)
    output_paths = new_scratch_path(spark), new_scratch_path(spark)
    with scratch_scope(spark), _eager_shuffle_cleanup(spark):
        scanned_docs, shingle_sets = _scan_documents(docs, shingle_words, threshold)
        members = materialize(_order_by_rarity(shingle_sets, threshold))
        groups = members.select("node", "group", "sketch", col("group").alias("star"))
        inter_group = _remaining_candidates(
            materialize(_build_prefix_index(members, threshold)), groups, threshold
        )
        intra_group = pair_up(
            *(groups.select("group", col("node").alias(side)) for side in "ab"),
            ["group"],
        )
        links = (
            _verified(
                inter_group.unionByName(
                    intra_group.filter(col("a") < col("b")).drop("group")
                ),
                members,
                threshold,
            )
            .join(
                shingle_sets.select(col("node").alias("a"), col("digest").alias("one")),
                "a",
            )
            .join(
                shingle_sets.select(
                    col("node").alias("b"), col("digest").alias("other")
                ),
                "b",
            )
            .withColumns(
                {
                    "digest": least("one", "other"),
                    "other_digest": greatest("one", "other"),
                }
            )
            .select("digest", "other_digest", "similarity")
        )
        return SimilarityJoinResult(
            *map(
                materialize,
                (links, scanned_docs.select("doc_id", "digest")),
                output_paths,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the representative of each component of ``near_duplicate_components``, with all its columns.

    Ties between rows with the same id and text are broken by the lowest hash of the other columns. Documents without
    words match nothing, so one is kept per id and text. Documents in singleton components bypass the shuffle,
    unless their id is a false positive in the Bloom filter of ids with duplicates.
    """
    components = near_duplicate_components(docs, shingle_words, similarity)
    duplicate_id_filter = _build_key_bloom_filter(
        components.filter(col("component_size") > 1), "doc_id"
    )
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    representatives = components.filter(col("representative")).join(
        *duplicate_id_filter, "left_semi"
    )
    deduplicated = (
        rows.join(*duplicate_id_filter, "left_semi")
        .select(struct("doc_id", _text_digest().alias("digest")).alias("key"), "row")
        .join(
            representatives.select(struct("doc_id", "digest").alias("key")),
            "key",
            "left_semi",
        )
        .groupBy("key")
        .agg(
            min_by("row", xxhash64(to_json(col("row").dropFields("text")))).alias("row")
        )
    )
    return (
        rows.join(*duplicate_id_filter, "left_anti")
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component, using 4-word shingles and a Jaccard similarity threshold of 0.85."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    components = near_duplicate_components(docs, shingle_words=4, similarity=0.85)
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def write_deduplicated(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write one document from each group of near duplicates to Parquet."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    drop_near_duplicates(docs).write.parquet(output)
