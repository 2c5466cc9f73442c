"""Test hard-negative mining against a brute-force, all-pairs reference."""

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from groundtime.llm import negatives
from groundtime.llm.negatives import BlockIndex, hilbert_keys, mine_hard_negatives


def make_embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        dict.fromkeys(
            ["vector", "score", "rank", "lane", "curve", "is_anchor"], lit("x")
        )
    )


def brute_force_negatives(rows, anchor_stride):
    points = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            point = (label, [math.floor(256 * x) for x in vector])
            points[vec_id] = min(points.get(vec_id, point), point)
    for anchor, (anchor_label, anchor_vec) in points.items():
        if anchor % anchor_stride:
            continue
        ranked = sorted(
            (-math.sumprod(anchor_vec[: len(v)], v[: len(anchor_vec)]), n, label)
            for n, (label, v) in points.items()
        )
        for positive_score, positive in [
            (-s, n) for s, n, label in ranked if label == anchor_label and n != anchor
        ][:5]:
            candidates = [
                (-s, n)
                for s, n, label in ranked
                if label != anchor_label
                and 50 * positive_score <= -100 * s <= 95 * positive_score
            ]
            yield from (
                (anchor, positive, rank, n, positive_score, score)
                for rank, (score, n) in enumerate(candidates[:3], 1)
            )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_keys_are_unique_and_consecutive_cells_are_adjacent(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(sorted_cells, axis=0)).sum(1) == 1).all()
    )


def test_triplets_match_brute_force_with_ties_duplicates_and_edge_cases(
    spark, as_if_large
):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-4, 4) / 256 for _ in range(4)], rng.choice([0, 0, 1, 2]))
        for n in range(-20, 300)
    ]
    rows += [(n, [2 / 256, 0.0, 0.01, -0.001], n % 3) for n in range(300, 450)]
    rows += [
        (n, [rng.uniform(3e6, 5e6), 1e6, 0.0, 1.0], 8 + n % 2) for n in range(450, 470)
    ]
    vectors = [
        None,
        [],
        [0.0] * 4,
        [0.01],
        [None, 1.0],
        [math.nan] * 4,
        [math.inf, 0.0],
        [-math.inf],
    ]
    rows += [(500 + 5 * n, vector, 0) for n, vector in enumerate(vectors)]
    rows += [
        rows[0],
        (5, [1.0] * 4, 7),
        (None, [1.0] * 4, 1),
        (600, [1.0] * 4, None),
        (605, [0.01] * 4, 99),
    ]
    sizes = {"block_rows": 8, "shard_values": 20, "lane_anchors": 40}
    triplets_df = mine_hard_negatives(
        make_embeddings(spark, rows), col("vec_id") % 5 == 0, **sizes
    )
    assert sorted(triplets_df.collect()) == sorted(brute_force_negatives(rows, 5)) != []
    assert [dtype for _, dtype in triplets_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]


def test_zone_maps_prune_most_blocks_in_low_dimensions(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [
        (n, (v / np.linalg.norm(v)).tolist(), n % 3)
        for n, v in enumerate(rng.normal(size=(6000, 3)))
    ]
    read_fractions = []
    original_reads = BlockIndex.reads

    def record_reads(index, windows, *args, **kwargs):
        reads_df = original_reads(index, windows, *args, **kwargs)
        read_count = sum(
            int.from_bytes(row.readers).bit_count() for row in reads_df.collect()
        )
        read_fractions.append(read_count / windows.count() / index.blocks.count())
        return reads_df

    monkeypatch.setattr(BlockIndex, "reads", record_reads)
    triplets_df = mine_hard_negatives(
        make_embeddings(spark, rows), col("vec_id") % 100 == 0, block_rows=16
    )
    assert sorted(triplets_df.collect()) == sorted(brute_force_negatives(rows, 100))
    assert len(read_fractions) == 4 and max(read_fractions) < 0.2


def test_empty_input_returns_no_triplets_and_overflow_raises(spark):
    assert mine_hard_negatives(make_embeddings(spark, []), lit(True)).collect() == []
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(make_embeddings(spark, [(1, [1e30], 0)]), lit(True))


def test_dot_products_are_computed_once_per_anchor(monkeypatch):
    score_ranges = {(1, 10): (0, 3), (1, 11): (6, 8), (1, 12): (2, 7), (2, 10): (4, 9)}
    common_fields = {"lane": 0, "label": 0, "floor_id": 99}
    windows = [
        common_fields
        | {
            "anchor_id": anchor,
            "positive_id": positive,
            "vector": [anchor],
            "floor": low,
            "ceiling": high,
        }
        for (anchor, positive), (low, high) in score_ranges.items()
    ]
    lane = negatives._Lane(pa.Table.from_pylist(windows), same_label=False)
    batch_sizes = []
    original_products = negatives._products
    monkeypatch.setattr(
        negatives,
        "_products",
        lambda left, right: batch_sizes.append(len(left))
        or original_products(left, right),
    )
    values = np.arange(10)
    matches = lane.matches(
        np.array([0, 1, 3]), 20 + values, values % 2, values[:, None]
    )
    assert sorted(zip(*matches)) == [
        (0, 21, 1),
        (0, 23, 3),
        (1, 27, 7),
        (3, 23, 6),
    ] and batch_sizes == [2]
