import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from groundtime.llm import duplicates
from groundtime.llm.duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_texts,
)
from groundtime.llm.sql import JACCARD_COMPONENTS
from tests.llm.corpus import to_multiset, documents, generate_text, run_sql


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_components(rows, width, threshold):
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = components[a] is not components[b] and len(
            shingle_sets[a] & shingle_sets[b]
        )
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    min_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in components
    ]
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def edited(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.randrange(40)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_near_duplicate_corpus(seed):
    """Generate near-threshold cases: clusters without their base text, edit chains, shared passages and short texts."""
    rng = random.Random(seed)
    texts = []
    for _ in range(8):
        base = generate_text(rng, rng.randint(20, 150))
        texts += [
            edited(rng, base, rng.randint(1, 5)) for _ in range(rng.randint(2, 50))
        ]
    chain_text = generate_text(rng, 90)
    for _ in range(40):
        texts.append(chain_text := edited(rng, chain_text, 1))
    passage = generate_text(rng, 70)
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 25))}" for _ in range(60)]
    texts += [" ".join(rng.choices("abA", k=rng.randint(1, 24))) for _ in range(150)]
    texts += [texts[0].upper(), texts[1].replace(" ", " \t\n"), "É a b c", "é a b c"]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[5])]


@pytest.mark.parametrize(("width", "similarity"), [(4, "0.85"), (5, "0.8"), (2, "0.4")])
def test_components_match_brute_force(spark, odd_rows, width, similarity):
    rows = make_near_duplicate_corpus(width) + odd_rows
    actual = near_duplicate_components(documents(spark, rows), width, float(similarity))
    expected = brute_force_components(rows, width, Fraction(similarity))
    assert to_multiset(
        actual.select("doc_id", "n_shingles", "component_id").collect()
    ) == to_multiset(expected)


def test_similarity_join_returns_each_matching_pair_of_distinct_texts_once(spark):
    rows = make_near_duplicate_corpus(7)
    edges, membership = find_similar_texts(documents(spark, rows), 3, 0.75)
    texts = {digest: dict(rows)[doc_id] for doc_id, digest in membership.collect()}
    actual = [
        (frozenset([texts[src], texts[dst]]), similarity)
        for src, dst, similarity in edges.collect()
    ]
    sets = {text: shingle_set(text, 3) for _, text in rows}
    pairs = (
        (frozenset([a, b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    assert to_multiset(actual) == to_multiset(pair for pair in pairs if pair[1] >= 0.75)
    assert membership.count() == len(rows)


def test_sample_corpus_components_match_reference_sql(spark, small_dir):
    actual = duplicates.jaccard_components(spark, small_dir)
    assert to_multiset(actual.collect()) == to_multiset(
        run_sql(JACCARD_COMPONENTS, small_dir)
    )


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(24)]
    rows = [
        (5, " ".join(words)),
        # Sharing 16 of the first text's 20 shingles meets the 0.8 threshold exactly; 15 falls below it.
        (3, " ".join(words[:20])),
        (4, " ".join(words[5:])),
        (None, " ".join(words)),
        (7, "alone", "en", "a"),
        (7, "alone", "de", "b"),
        (7, "another text"),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 4, 7, 7, 8, 9]


def test_large_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(1)
    base = generate_text(rng, 150).split()
    texts = [base] * 200
    for i in range(800):
        edit_positions = rng.sample(range(150), rng.randint(1, 6))
        texts.append(
            [
                f"own{i}" if pos in edit_positions else word
                for pos, word in enumerate(base)
            ]
        )
    pair_counts, verify = [], duplicates._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(duplicates, "_verified", verify_spy)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    actual = near_duplicate_components(documents(spark, rows), 4, 0.85)
    assert sum(pair_counts) < 3 * len(rows)
    expected = brute_force_components(rows, 4, 0.85)
    assert to_multiset(
        actual.select("doc_id", "n_shingles", "component_id").collect()
    ) == to_multiset(expected)


def test_templated_page_pairs_are_pruned_before_shingle_comparison(spark, monkeypatch):
    rng = random.Random(2)
    template = list(enumerate(generate_text(rng, 200).split()))
    pages = (
        [
            word if pos % 10 else f"slot{pos}-{rng.randrange(4)}"
            for pos, word in template
        ]
        for _ in range(300)
    )
    rows = list(enumerate(map(" ".join, pages)))
    rows += [(1000 + doc_id, text + " more") for doc_id, text in rows[:10]]
    pair_counts, verify = [], duplicates._verified
    monkeypatch.setattr(
        duplicates,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or verify(*args),
    )
    actual = near_duplicate_components(documents(spark, rows), 4, 0.85).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert to_multiset(actual.collect()) == to_multiset(
        brute_force_components(rows, 4, 0.85)
    ) and pair_counts[-1] < len(rows)


def test_rejects_out_of_range_similarity(no_documents):
    with pytest.raises(ValueError):
        near_duplicate_components(no_documents, similarity=0)


def test_empty_input_preserves_schema(no_documents):
    deduped_df = drop_near_duplicates(no_documents)
    assert deduped_df.dtypes == no_documents.dtypes and deduped_df.collect() == []


def test_saturated_filter_does_not_change_results(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(duplicates, "_FILTER_BLOCKS", 1)
    rows = [(doc_id, f"text {doc_id % 150}") for doc_id in range(200)]
    deduped_df = drop_near_duplicates(documents(spark, rows + odd_rows)).select(
        "doc_id", "text"
    )
    assert to_multiset(deduped_df.collect()) == to_multiset({*rows[:150], *odd_rows})
