"""Test skew-tolerant operators against plain Python results, using small chunk and salt bucket sizes."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    when,
)

from groundtime.operators import changes, graph, joins, ordered, shaping
from groundtime.operators.similarity import find_similar_matches
from groundtime.schemas import LONG, STRING, record
from tests.compare import assert_same_rows, collect_sorted_rows


def test_forward_fill_propagates_across_all_null_chunks(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (key, n, n if rng.random() < 0.1 else None)
        for key in ("a", None)
        for n in rng.sample(range(400), 150)
    ]
    filled_df = ordered.forward_fill(
        spark.createDataFrame(rows, "k string, n long, v long"),
        ["k"],
        "n",
        "v",
        chunk_rows=7,
    )
    expected = [
        (
            key,
            n,
            max(
                (v for k, m, v in rows if k == key and m <= n and v is not None),
                default=None,
            ),
        )
        for key, n, _ in rows
    ]
    assert_same_rows(filled_df.collect(), expected)


def test_hot_key_with_tied_timestamps_is_chunked_and_stays_ordered(spark, as_if_large):
    rows = [("hot" if n % 4 else None, 0, n) for n in range(400)]
    chunked_df = ordered.chunk_by_range(
        spark.createDataFrame(rows, "k string, t long, n long"), ["k"], ["t", "n"]
    )
    assert (
        max(
            size
            for _, size in chunked_df.groupBy(ordered.CHUNK_COLUMN).count().collect()
        )
        < 100
    )

    preceding = {n: [m for k, _, m in rows if k == key and m < n] for key, _, n in rows}
    indexed_df = ordered.add_row_index(chunked_df, ["k"], ["t", "n"], "position")
    preceding_max_df = ordered.add_preceding_max(
        chunked_df, ["k"], ["t", "n"], col("n"), "previous"
    )
    assert dict(collect_sorted_rows(indexed_df, "n", "position")) == {
        n: len(values) for n, values in preceding.items()
    }
    assert dict(collect_sorted_rows(preceding_max_df, "n", "previous")) == {
        n: max(values, default=None) for n, values in preceding.items()
    }


def test_keep_first_preserves_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("k", 2, "late"), ("k", 1, None), (None, 5, "x")], "k string, n int, v string"
    )
    assert collect_sorted_rows(ordered.keep_first(df, ["k"], ["n"])) == [
        ("k", 1, None),
        (None, 5, "x"),
    ]


def test_lookup_join_allows_aqe_skew_join_optimization(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(100_000).select(
        "id", when(col("id") % 50 == 0, col("id")).otherwise(0).alias("k")
    )
    lookup_df = spark.range(1_000).groupBy((col("id") % 500).alias("k")).count()
    totals_df = joins.lookup_join(facts_df, lookup_df, ["k"]).agg(
        F.sum("id"), F.sum("count")
    )
    assert tuple(totals_df.collect()[0]) == (sum(range(100_000)), 2 * 98_010)
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_matches_null_keys_only_when_enabled(spark, as_if_large):
    facts_df = spark.createDataFrame(
        [(1, "a", None), (2, "a", "x")], "id int, k string, l string"
    )
    lookup_df = spark.createDataFrame(
        [("a", None, 10), ("a", "x", 20)], "k string, l string, v int"
    )
    assert collect_sorted_rows(
        joins.lookup_join(facts_df, lookup_df, ["k", "l"], spread_nulls_by=["id"]),
        "id",
        "v",
    ) == [(1, None), (2, 20)]
    assert collect_sorted_rows(
        joins.lookup_join(facts_df, lookup_df, ["k", "l"], nulls_match=True), "id", "v"
    ) == [(1, 10), (2, 20)]


@pytest.mark.parametrize("most_split", [1, 10])
def test_fan_out_join_emits_each_combination_once_across_partitions(spark, most_split):
    sizes = {
        "wide": (9, 12),
        "tall": (30, 0),
        "plain": (1, 2),
        "bare": (0, 0),
        "orphan": (40, 1),
    }
    children = [
        [(key, f"{key}{side}-{n}") for key in sizes for n in range(sizes[key][side])]
        for side in (0, 1)
    ]
    parents = [key for key in sizes if key != "orphan"]
    child_dfs = {
        name: spark.createDataFrame([*rows, (None, "lost")], ["k", name])
        for name, rows in zip("xy", children)
    }
    joined_df = joins.fan_out_join(
        spark.createDataFrame(zip(parents), ["k"]),
        "k",
        child_dfs,
        rows_per_lane=4,
        most_split=most_split,
    )

    children_by_key = {
        key: [[child for k, child in rows if k == key] or [None] for rows in children]
        for key in parents
    }
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(key, *pair) for key in parents for pair in product(*children_by_key[key])],
    )
    assert (
        max(Counter(row.task for row in actual if row.k == "wide").values())
        < 9 * 12 / 2
    )


def test_connected_components_of_shuffled_path_star_and_cycle(spark):
    path = random.Random(2).sample(range(600), 600)
    edges = [
        *zip(path, path[1:]),
        *((1_000, n) for n in range(1_001, 1_300)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-2, -1),
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    groups = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in groups) == [
        [-3, -2, -1],
        list(range(600)),
        list(range(1_000, 1_300)),
    ]


def test_find_chain_roots_handles_long_chain_with_branches(spark):
    links = [(n, n - 1) for n in range(1, 300)] + [
        (1_000, 150),
        (1_001, 150),
        (2_001, 2_000),
    ]
    roots_df = graph.find_chain_roots(
        spark.createDataFrame(links, "node long, previous long")
    )
    expected = [(n, 0, n) for n in range(1, 300)] + [
        (1_000, 0, 151),
        (1_001, 0, 151),
        (2_001, 2_000, 1),
    ]
    assert_same_rows(roots_df.collect(), expected)


def test_find_similar_matches_agrees_with_brute_force(spark):
    rng = random.Random(3)
    base_tokens = [rng.sample(range(60), 14) for _ in range(40)]
    token_sets = {
        n: {
            str(t)
            for t in rng.choice(base_tokens)[: rng.randint(8, 14)]
            + rng.sample(range(60), 2)
        }
        for n in range(400)
    }
    token_sets |= {n: {"the", "same"} for n in range(400, 600)} | {
        600: set(),
        601: set(),
    }
    rows = [(n, [*tokens, *tokens], n % 3 == 0) for n, tokens in token_sets.items()] + [
        (602, None, False)
    ]
    matches = find_similar_matches(
        spark.createDataFrame(rows, "id long, tokens array<string>, is_target boolean")
    ).collect()

    def jaccard(left, right):
        return len(token_sets[left] & token_sets[right]) / (
            len(token_sets[left] | token_sets[right]) or 1
        )

    expected_ids = {
        n
        for n in token_sets
        if n % 3 and any(jaccard(n, m) >= 0.7 for m in token_sets if m % 3 == 0)
    }
    assert all(
        n in expected_ids and m % 3 == 0 and 0.7 <= score == jaccard(n, m)
        for n, m, score in matches
    )
    assert len(matches) == len({row.id for row in matches}) == len(expected_ids)


def test_near_threshold_matches_are_found_despite_high_frequency_tokens(spark):
    rng = random.Random(4)
    common_tokens = {f"stock {n}" for n in range(14)}
    rare_tokens = [f"detail {n}" for n in range(3_000)]
    targets = {
        n: common_tokens | set(rng.sample(rare_tokens, 10 + n % 2))
        for n in range(2_000)
    }
    # Each probe shares 21 tokens with one target, giving a Jaccard similarity of 0.70 to 0.75, or just under 0.70.
    probes = {
        2_000 + n: common_tokens
        | {
            *sorted(targets[n] - common_tokens)[:7],
            *(f"own {n} {k}" for k in range(4 + n % 3)),
        }
        for n in range(300)
    }
    rows = [
        (n, sorted(tokens), n in targets) for n, tokens in (targets | probes).items()
    ]
    matches = find_similar_matches(
        spark.createDataFrame(rows, "id long, tokens array<string>, is_target boolean")
    ).collect()

    pairs = product(probes.items(), targets.items())
    scored_pairs = (
        (n, m, len(probe & target) / len(probe | target))
        for (n, probe), (m, target) in pairs
    )
    expected = [pair for pair in scored_pairs if pair[2] >= 0.7]
    assert len(matches) == len(expected) == 250
    assert_same_rows(matches, expected)


def test_flag_new_rows_flags_first_row_per_new_key(spark):
    stored_df = spark.createDataFrame(
        [("old", None), ("old", None)], "k string, t string"
    )
    rows = [
        ("old", None, "f", 1),
        ("new", None, "g", 1),
        ("new", None, "f", 9),
        ("old", "x", "f", 2),
    ]
    incoming_df = spark.createDataFrame(rows, "k string, t string, f string, n int")
    flagged_df = changes.flag_new_rows(stored_df, incoming_df, ["k", "t"], ["f", "n"])
    assert collect_sorted_rows(flagged_df.filter(col("is_new")), "f", "n") == [
        ("f", 2),
        ("f", 9),
    ]
    assert flagged_df.count() == 4


def test_null_edits_preserve_values_and_only_upsert_inserts(spark):
    stored_df = spark.createDataFrame(
        [("a", "x"), ("b", None), ("c", "z")], "k string, v string"
    )
    edits_df = spark.createDataFrame(
        [("a", None), ("b", "y"), ("d", "new")], "k string, v string"
    )
    expected_patched = [("a", "x", "kept"), ("b", "y", "updated"), ("c", "z", "kept")]
    assert (
        collect_sorted_rows(changes.patch_by_id(stored_df, edits_df, "k"))
        == expected_patched
    )
    assert collect_sorted_rows(changes.upsert_by_key(stored_df, edits_df, "k")) == [
        *expected_patched,
        ("d", "new", "inserted"),
    ]
    assert collect_sorted_rows(changes.delete_by_key(stored_df, edits_df, ["k"])) == [
        ("c", "z")
    ]


def test_columns_are_normalized_mapped_and_reordered(spark):
    normalized_df = shaping.normalize_headers(
        spark.createDataFrame([("7", "x", "y")], [" No. ", "Tail", "helper"])
    )
    mapped_df = shaping.conform_to_schema(
        normalized_df,
        record(number=LONG, tail=STRING, absent=STRING),
        {"number": "no."},
    )
    assert shaping.move_columns_after(
        mapped_df, "number", ["absent"]
    ).first().asDict() == {
        "number": 7,
        "absent": None,
        "tail": "x",
    }
    assert shaping.move_columns_after(
        mapped_df, "absent", ["tail", "number"]
    ).columns == ["absent", "tail", "number"]


def test_flatten_drops_metadata_at_any_depth(spark):
    schema = "id int, code struct<name: string, attributes: string, maker: struct<attributes: string, name: string>>"
    flat_df = shaping.flatten(
        spark.createDataFrame([(1, ("a", "-", ("-", "m"))), (2, None)], schema)
    )
    assert flat_df.columns == ["id", "code__name", "code__maker__name"]
    assert collect_sorted_rows(
        shaping.extract_child(flat_df, "code", ["id"]), "id", "maker__name"
    ) == [(1, "m"), (2, None)]
