import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from groundtime.llm import decontamination
from groundtime.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
)
from groundtime.llm.sql import BENCHMARK_OVERLAP
from tests.llm.corpus import to_multiset, documents, generate_text, run_sql


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_search(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").withColumn(
        "window", lit("x")
    )


@pytest.mark.parametrize("filter_bits", [1 << 27, 64])
def test_hits_match_brute_force_even_with_saturated_filter(
    spark, odd_rows, as_if_large, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", filter_bits)
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "b", "é", "É7"]) + rng.choice(" _,\n")
            for _ in range(n_words)
        )

    items = [
        (item_id, make_text(rng.choice([4, 5, 7, 9, 10, 11, 30])))
        for item_id in range(30)
    ]
    items += [
        (30, "Rare"),
        (31, "two words"),
        (32, None),
        (33, "..."),
        (None, "no id here"),
        (34, items[0][1]),
    ]
    items += [items[1], (35, "ha " * 14), (36, odd_rows[3][1][-150:])]
    rows = [
        (
            n,
            make_text(rng.randrange(40))
            + rng.choice(items[:30])[1][: rng.randrange(60)],
        )
        for n in range(200)
    ]
    rows += enumerate(
        ["rare rarer RARE", "one two", "words two-words", "No id, here", "ha " * 50],
        start=300,
    )
    rows += odd_rows
    actual = find_contamination(documents(spark, rows), benchmark(spark, items)).drop(
        "text_hash"
    )
    assert to_multiset(actual.collect()) == to_multiset(brute_force_search(rows, items))


def test_lower_containment_threshold_matches_passage_with_one_changed_word(spark):
    item = "a b c d e f g h i j"
    rows = [
        (1, "x a b c d Z f g h i j y"),
        (2, "a b Z d e f g Z i j"),
        (3, "Z b c d e f g h i j"),
        (4, item[2:]),
    ]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, [(1, item)]), containment=0.6
    )
    hits = {row.doc_id: row.hit_words for row in actual.collect()}
    assert hits == {1: list(range(1, 11)), 2: [], 3: list(range(10)), 4: []}


def test_shared_instruction_produces_one_row_per_document_item_pair(spark, monkeypatch):
    instruction = generate_text(random.Random(1), 29)
    pair_dfs, pair_up = [], decontamination.pair_up
    monkeypatch.setattr(
        decontamination,
        "pair_up",
        lambda *args: pair_dfs.append(pair_up(*args)) or pair_dfs[-1],
    )
    docs = documents(
        spark, [(doc_id, f"page{doc_id} {instruction}") for doc_id in range(60)]
    )
    items = spark.createDataFrame(
        [(n, f"{instruction} item{n}") for n in range(50)], "item_id long, text string"
    )
    actual = find_contamination(docs, items).select("hit_words", "item_ids").collect()
    assert (
        actual == [(list(range(1, 30)), list(range(50)))] * 60
        and pair_dfs[0].count() == 60 * 50
    )


def test_only_contaminated_rows_are_dropped(spark):
    item = generate_text(random.Random(1), 30)
    docs = documents(
        spark,
        [
            (1, item),
            (1, "clean"),
            (None, item.upper()),
            (None, "clean"),
            (2, None),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert clean_df.dtypes == docs.dtypes
    assert to_multiset(row[:2] for row in clean_df.collect()) == to_multiset(
        [(1, "clean"), (None, "clean"), (2, None), (2, None)]
    )


def test_empty_tables(spark, no_documents):
    assert (
        drop_contaminated(documents(spark, [(1, "a b")]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        find_contamination(no_documents, benchmark(spark, [(1, "a b")])).collect() == []
    )


def test_sample_corpus_overlap_report_matches_brute_force(spark, small_dir):
    rows, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, ids in brute_force_search(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(benchmark_overlap(spark, small_dir).collect()) == to_multiset(
        expected
    )
    assert to_multiset(run_sql(BENCHMARK_OVERLAP, small_dir)) == to_multiset(expected)
