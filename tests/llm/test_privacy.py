"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re
import time
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product
from math import log

import pyarrow as pa
import pyarrow.parquet as pq

from groundtime.llm import privacy
from groundtime.llm.privacy import (
    find_identifiers,
    mask_personal_data,
    personal_data_spans,
    sanitise,
)
from tests.llm.corpus import to_multiset, documents


def passes_luhn(digits):
    doubled = [int(digit) * 2 for digit in digits[-2::-2]]
    return (
        sum(map(int, digits[::-2])) + sum(value - 9 * (value > 9) for value in doubled)
    ) % 10 == 0


def reference_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def test_identifiers_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        *"a_@+-. ()😀٣",
        "b.c",
        "@x.y",
        "1.",
        "1.2.3",
        "0255",
        "256",
        "4111 1111",
        "1111-1111",
        "0000",
        "+1",
        "55",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(30_000)]
    results = [
        [tuple(span.values()) for span in spans]
        for spans in find_identifiers(pa.array(texts)).to_pylist()
    ]
    assert results == [reference_spans(text) for text in texts]
    assert {span[0] for spans in results for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_character_runs_are_scanned_in_linear_time():
    start_time = time.process_time()
    (spans,) = find_identifiers(
        pa.array(["a" * 500_000 + " x@y.z " + "1" * 500_000 + " 1.2.3.4"])
    ).to_pylist()
    assert [span["kind"] for span in spans] == ["email", "ip"]
    assert time.process_time() - start_time < 10


def test_quasi_identifiers_are_generalised_or_redacted(spark, as_if_large):
    rows = [
        (doc_id, f"write to the office in Marburg or {doc_id}") for doc_id in range(200)
    ]
    rows += [
        (200, "Zyxwell in Marlowick: write to zy@example.com"),
        (201, "write to ZY@example.com or the ZYXWELL office in Marlowick. Once"),
        # This name appears only with this IP address.
        (202, "Quillfeather 10.0.0.1"),
    ]
    results = {
        row.row.doc_id: row for row in sanitise(documents(spark, rows)).collect()
    }
    assert results[200].row.text == "[REDACTED] in mar…: write to [EMAIL]"
    assert (
        results[201].row.text
        == "write to [EMAIL] or the [REDACTED] office in mar…. Once"
    )
    assert results[202].row.text == "[REDACTED] [IP]"
    assert [tuple(span) for span in results[200].spans] == [
        ("email", 31, 45),
        ("term", 0, 7),
        ("term", 11, 20),
    ]
    assert all(
        results[doc_id].row.text == text and not results[doc_id].spans
        for doc_id, text in rows[:200]
    )


def test_redacts_cooccurring_names_regardless_of_distance_from_identifier(spark):
    body = "please write to the office " * 20
    pii_texts = {
        200: f"Zyxwell {body} zy@example.com",
        201: f"Zyxwell {body} zy@example.com office",
        202: "Vornholt v@example.org",
        203: "Vornholt v@example.org office",
        204: f"Vornholt {body} v@example.org",
        205: "x4111111111111111",
        206: "x4111111111111111 office",
    }
    docs = documents(
        spark,
        [*((doc_id, f"{body}{doc_id}") for doc_id in range(200)), *pii_texts.items()],
    )
    masked = {
        row.doc_id: row.text
        for row in mask_personal_data(docs).collect()
        if row.text != f"{body}{row.doc_id}"
    }
    assert masked == {
        200: f"[REDACTED] {body} [EMAIL]",
        201: f"[REDACTED] {body} [EMAIL] office",
        202: "[REDACTED] [EMAIL]",
        203: "[REDACTED] [EMAIL] office",
        204: f"[REDACTED] {body} [EMAIL]",
        205: "[CARD]",
        206: "[CARD] office",
    }


def test_redacts_names_but_not_other_rare_words_for_single_document_entities(spark):
    body = "please write to the office in Marburg " * 20
    expected_by_text = {
        f"From Dr. Quillfeather: {body} q@example.com": f"From Dr. [REDACTED]: {body} [EMAIL]",
        f"ask vornholt or {body} vornholt@example.com": f"ask [REDACTED] or {body} [EMAIL]",
        f"Grudgingly ask. Hitherto {body} posthaste 10.0.0.1": f"Grudgingly ask. Hitherto {body} posthaste [IP]",
        "山田太郎 10.0.0.2": "[REDACTED] [IP]",
    }
    clean_text = f"From Dr. Lee: ask or {body}"
    docs = documents(spark, list(enumerate([*expected_by_text, *[clean_text] * 200])))
    masked = [row.text for row in mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == [*expected_by_text.values(), *[clean_text] * 200]


def test_single_cooccurrence_scores_higher_for_terms_specific_to_entity_type(spark):
    texts = [
        "zyxwell a@example.com",
        "zyxwell b@example.com",
        "posthaste c@example.com",
        "posthaste 10.0.0.1",
    ]
    docs = documents(
        spark, list(enumerate([*texts, *(f"office {i}" for i in range(200))]))
    )
    masked = dict(
        sanitise(docs, disclosure=0.7).select("row.doc_id", "row.text").collect()
    )
    assert [masked[n] for n in range(4)] == [
        *["[REDACTED] [EMAIL]"] * 2,
        "posthaste [EMAIL]",
        "posthaste [IP]",
    ]


def reference_sanitise(texts, disclosure):
    """Map each distinct text to its sanitised form by scoring all of its (entity, term) pairs."""
    distinct_texts = pa.array(sorted(set(texts)))
    spans = find_identifiers(distinct_texts)
    entities = [
        [tuple(entity.values()) for entity in doc_entities]
        for doc_entities in privacy._extract_entities(distinct_texts, spans).to_pylist()
    ]
    terms = [
        dict(entry.values() for entry in entries)
        for entries in privacy._document_terms(distinct_texts, spans).to_pylist()
    ]
    counts, name_scores = Counter(), defaultdict(list)
    for doc_entities, doc_terms in zip(entities, terms):
        counts.update([*doc_entities, *doc_terms, *product(doc_entities, doc_terms)])
        for kind, term in product({kind for kind, _ in doc_entities}, doc_terms):
            name_scores[kind, term].append(doc_terms[term])

    def discloses(entity, term):
        scores = name_scores[entity[0], term]
        information_content = log(len(distinct_texts) / counts[entity])
        cooccurrences = (
            counts[entity, term] - 1 + (len(scores) - 1 + max(scores)) / counts[term]
        )
        return (
            cooccurrences > 0
            and information_content + log(cooccurrences / counts[term])
            >= disclosure * information_content
            > 0
        )

    risky_terms = [
        [t for t in doc_terms if any(discloses(e, t) for e in doc_entities)]
        for doc_entities, doc_terms in zip(entities, terms)
    ]
    return dict(
        zip(
            distinct_texts.to_pylist(),
            privacy._redact_texts(distinct_texts, spans, pa.array(risky_terms))
            .field("text")
            .to_pylist(),
        )
    )


def test_redaction_matches_brute_force_and_counts_duplicates_once(spark):
    rng = random.Random(2)

    def generate_document():
        person_ids = rng.sample(range(40), rng.choice([0, 0, 1, 1, 3]))
        words = [
            rng.choice("wwW") + str(int(rng.paretovariate(0.4)))
            for _ in range(rng.randint(1, 12))
        ]
        words += [f"{n}{rng.choice('abc')}" for n in person_ids] + [
            (f"10.0.0.{n}", f"p{n}@x.org")[n % 2] for n in person_ids
        ]
        return " ".join(rng.sample(words, len(words)))

    texts = [generate_document() for _ in range(150)]
    texts += rng.choices(texts, k=80)
    masked = (
        mask_personal_data(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in masked] == list(
        map(reference_sanitise(texts, 0.9).get, texts)
    )
    assert 20 < sum("REDACTED" in row.text for row in masked) < 120


def test_contact_list_avoids_pair_explosion_and_terms_at_threshold_are_redacted(
    spark, monkeypatch
):
    contacts = [f"Ask Q{n:03} at p{n}@example.com" for n in range(300)]
    pair_dfs, original_pair_up = [], privacy.pair_up
    monkeypatch.setattr(
        privacy,
        "pair_up",
        lambda *args: pair_dfs.append(original_pair_up(*args)) or pair_dfs[-1],
    )
    results = sanitise(
        documents(spark, list(enumerate([*contacts, "\n".join(contacts)]))),
        disclosure=1.0,
    ).collect()
    assert not any(re.search(r"Q\d", row.row.text) for row in results) and pair_dfs[
        0
    ].count() < 5 * len(contacts)


def test_masking_preserves_edge_case_rows_and_merges_overlapping_spans(
    spark, odd_rows, no_documents
):
    pii_rows = [
        (None, "😀 +1 10.20.30.40 5, a@b.co"),
        (1, "4111 1111 1111 1111"),
        (1, "4111 1111 1111 1111"),
    ]
    docs = documents(spark, odd_rows + pii_rows)
    masked_df = mask_personal_data(docs)
    expected_df = documents(
        spark, [*odd_rows, (None, "😀 [PHONE], [EMAIL]"), (1, "[CARD]"), (1, "[CARD]")]
    )
    assert masked_df.dtypes == docs.dtypes
    assert to_multiset(masked_df.collect()) == to_multiset(expected_df.collect())
    assert mask_personal_data(no_documents).collect() == []


def test_span_report_matches_reference_on_sample_corpus(spark, small_dir):
    results = {
        row.doc_id: row for row in personal_data_spans(spark, small_dir).collect()
    }
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        spans, row = reference_spans(doc["text"]), results.pop(doc["doc_id"])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            serialised_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.partition(",term")[0] == serialised_spans
    assert not results
