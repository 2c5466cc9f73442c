import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when, xxhash64

from groundtime.llm.sharding import shard_documents, shard_manifest, write_shards
from tests.llm.corpus import to_multiset, documents

FIRST_JOB_SCRIPT = """
import sys
from pyspark.sql import functions as F
from groundtime.llm.sharding import shard_documents
from groundtime.runtime.session import build_session

spark = build_session("local[2]", {"spark.ui.showConsoleProgress": "false"})
shard_documents(spark.read.parquet(sys.argv[1]), 3, F.col("doc_id"), file_bytes=4_000).write.parquet(sys.argv[2])
"""


def weight(text):
    return len((text or "").encode()) + 8


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shards_are_balanced_and_sorted_with_skewed_key(spark):
    rng = random.Random(0)
    rows = [(doc_id, "é" * rng.randrange(60)) for doc_id in range(-3000, 3000)]
    key = when(col("doc_id") % 2 == 0, 5).otherwise(
        col("doc_id") * col("doc_id") * col("doc_id")
    )
    sharded_df = shard_documents(
        documents(spark, rows), 7, key, tolerance=0.005, file_bytes=20_000
    )
    shards = group_by_shard(sharded_df.collect())
    target_bytes = sum(weight(text) for _, text in rows) / 7
    assert [sum(weight(row.text) for row in shard) for shard in shards.values()] == [
        pytest.approx(target_bytes, 0.01)
    ] * 7
    keys = [
        5 if row.doc_id % 2 == 0 else row.doc_id**3
        for shard in shards.values()
        for row in shard
    ]
    assert keys == sorted(keys)
    assert sharded_df.select(spark_partition_id()).distinct().count() == 21


@pytest.mark.parametrize("file_bytes", [4_000, 256 << 20])
def test_shard_assignments_match_reference_sort_and_cumulative_sum(
    spark, file_bytes, as_if_large
):
    rng = random.Random(1)
    ids = {*range(-200, 200), *(rng.randrange(-(2**62), 2**62) for _ in range(400))}
    rows = [(doc_id, "x" * rng.randrange(200)) for doc_id in sorted(ids)]
    offsets = [0, *accumulate(weight(text) for _, text in rows)]
    boundaries = [
        min(range(len(offsets)), key=lambda i: abs(offsets[i] - offsets[-1] * n / 5))
        for n in range(6)
    ]
    expected = [
        (doc_id, shard, slot)
        for shard, (start, stop) in enumerate(pairwise(boundaries))
        for slot, (doc_id, _) in enumerate(rows[start:stop])
    ]
    rng.shuffle(rows)
    sharded_df = shard_documents(
        documents(spark, rows), 5, col("doc_id"), tolerance=0, file_bytes=file_bytes
    )
    assert sorted(sharded_df.select("doc_id", "shard", "slot").collect()) == expected


def test_driver_collect_is_bounded_and_hot_key_is_split_across_partitions(
    spark, monkeypatch
):
    df_class, collect_sizes = type(spark.range(1)), []
    original_collect = df_class.collect

    def record_collect(df):
        rows = original_collect(df)
        collect_sizes.append(len(rows))
        return rows

    docs = spark.range(60_000).select(
        col("id").alias("doc_id"), lit("x" * 92).alias("text")
    )
    key = xxhash64(greatest("doc_id", lit(20_000)))
    with monkeypatch.context() as patch:
        patch.setattr(df_class, "collect", record_collect)
        sharded_df = shard_documents(docs, 3, key, file_bytes=50_000)
    assert max(collect_sizes) <= 2 * 18
    rows = sharded_df.select(
        "shard", "slot", spark_partition_id().alias("task")
    ).collect()
    assert sum(map(len, group_by_shard(rows).values())) == 60_000
    assert max(Counter(row.task for row in rows).values()) * 100 < 3 * 50_000


def test_splits_large_shards_in_first_job_of_application(tmp_path, pytestconfig):
    # Spark assigns expression IDs per process, and only the first few can collide with lambda variables.
    rows = [
        {"doc_id": n, "text": "x" * 92, "lang": "en", "source": "web", "n_chars": 92}
        for n in range(300)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    command = [
        sys.executable,
        "-c",
        FIRST_JOB_SCRIPT,
        tmp_path / "documents.parquet",
        tmp_path / "placed",
    ]
    job = subprocess.run(
        command, cwd=pytestconfig.rootpath, capture_output=True, text=True, timeout=600
    )
    assert job.returncode == 0, job.stderr
    sharded_rows = pq.read_table(tmp_path / "placed").sort_by("doc_id").to_pylist()
    assert sharded_rows == [
        {**row, "shard": n // 100, "slot": n % 100} for n, row in enumerate(rows)
    ]


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark, odd_rows):
    docs = documents(spark, odd_rows)
    sharded_df = shard_documents(docs.withColumn("shard", lit("old")), 24)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    rows = sharded_df.collect()
    assert set(group_by_shard(rows)) <= set(range(24))
    assert to_multiset(row[:-2] for row in rows) == to_multiset(docs.collect())


def test_handles_single_shard_and_empty_input(spark, no_documents):
    assert sorted(
        row.slot
        for row in shard_documents(documents(spark, [(1, "a"), (1, "a")]), 1).collect()
    ) == [0, 1]
    assert shard_documents(no_documents, 24).collect() == []


def test_manifest_covers_every_document_with_one_shuffle(spark, small_dir):
    manifest = shard_manifest(spark, small_dir)
    plan = manifest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], weight(doc["text"]), zlib.crc32(doc["text"].encode()))
        for doc in docs
    ]
    rows = manifest.collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    sizes = [
        sum(row["size"] for row in shard) for shard in group_by_shard(rows).values()
    ]
    assert (
        sizes
        == [pytest.approx(sum(sizes) / 24, abs=max(row["size"] for row in rows))] * 24
    )


def test_writes_shards_in_slot_order(spark, tiny_dir, tmp_path):
    write_shards(spark, tiny_dir, str(tmp_path / "shards"), shards=3)
    slots_by_shard = [
        pq.read_table(tmp_path / f"shards/shard={shard}")["slot"].to_pylist()
        for shard in range(3)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard))
        == pq.read_metadata(f"{tiny_dir}/documents.parquet").num_rows
    )
