import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import to_multiset, documents, generate_text


def write_tables(spark, folder, rows, benchmark_text):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, odd_rows, bpe_path, tmp_path
):
    rng = random.Random(5)
    clean_texts = {
        doc_id: generate_text(rng, rng.randint(60, 700)) for doc_id in range(120)
    }
    benchmark_text = generate_text(rng, 30)
    email_body = generate_text(rng, 200)
    # Synthetic rows: low-quality text, exact and near duplicates, a leaked benchmark item and an email address.
    dirty_rows = [
        (200, generate_text(rng, 100).replace(" ", "### ")),
        (201, clean_texts[1]),
        (202, clean_texts[2] + " extra"),
        (203, f"{generate_text(rng, 80)} {benchmark_text}"),
        (204, f"{email_body} kim@example.com"),
    ]
    edge_case_rows = [row for row in odd_rows if row[0] != 9006]
    write_tables(
        spark,
        tmp_path,
        [*clean_texts.items(), *dirty_rows, *edge_case_rows],
        benchmark_text,
    )

    tokens_by_doc = defaultdict(list)
    for piece in sorted(
        corpus_pipeline.run(spark, str(tmp_path)).collect(),
        key=lambda piece: piece.start,
    ):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(bpe_path)
    long_enough = {
        doc_id: text
        for doc_id, text in edge_case_rows
        if len((text or "").split()) >= 50
    }
    expected = clean_texts | long_enough | {204: f"{email_body} [EMAIL]"}
    assert set(tokens_by_doc) == set(expected)
    assert all(
        tokenizer.decode(token_ids[:-1]) == expected[doc_id]
        for doc_id, token_ids in tokens_by_doc.items()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], "an item")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_in_isolation(
    spark, odd_rows, bpe_path, tmp_path, name, stage
):
    write_tables(spark, tmp_path, odd_rows, odd_rows[7][1])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    result_df = stage(spark, docs, str(tmp_path))
    if name == "packing":
        encode = Tokenizer.from_file(bpe_path).encode
        first_pieces = (
            result_df.filter("start = 0").select("doc_id", "doc_tokens").collect()
        )
        assert to_multiset(first_pieces) == to_multiset(
            (doc_id, len(encode(text or "").ids) + 1) for doc_id, text in odd_rows
        )
        return
    expected = {
        "quality_rules": [row for row in odd_rows if len((row[1] or "").split()) >= 50],
        "jaccard_join": set(odd_rows),
        "decontamination": [row for row in odd_rows if row != odd_rows[7]],
        "pii": odd_rows,
    }
    assert result_df.dtypes == docs.dtypes and to_multiset(
        result_df.select("doc_id", "text").collect()
    ) == to_multiset(expected[name])
