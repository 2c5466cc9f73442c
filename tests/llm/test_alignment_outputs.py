"""Test the alignment groups and vocabulary map consumed by distillation jobs."""

from collections import defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from groundtime.llm.alignment import align_tokens, explode_groups, build_vocabulary_map
from tests.llm.corpus import documents


def test_exploded_groups_decode_to_same_text_and_cover_all_tokens(
    spark, bpe_path, pieces_path
):
    texts = {
        1: "Unbelievably tokenized  words",
        2: None,
        3: "",
        4: "Grüße 😀 数据\n1234567",
        5: "a▁b",
        6: "x",
    }
    docs = documents(spark, list(texts.items())).coalesce(2)
    bpe = Tokenizer.from_file(bpe_path)
    sp = SentencePieceProcessor(model_file=pieces_path)
    by_doc = defaultdict(lambda: ([], [], []))
    for row in sorted(
        explode_groups(align_tokens(docs, bpe_path, pieces_path)).collect()
    ):
        groups, a_ids, b_ids = by_doc[row.doc_id]
        assert (row.group, row.a_start, row.b_start) == (
            len(groups),
            len(a_ids),
            len(b_ids),
        )
        groups.append(row.group)
        a_ids += row.a_ids
        b_ids += row.b_ids
        assert bpe.decode(a_ids).rstrip("�") == " " + sp.decode(b_ids).rstrip("�")
    expected = {
        n: (
            bpe.encode(" " + texts[n], add_special_tokens=False).ids,
            sp.encode(texts[n]),
        )
        for n in (1, 4, 6)
    }
    assert {doc_id: actual[1:] for doc_id, actual in by_doc.items()} == expected


def test_vocabulary_map_picks_most_frequent_match_and_breaks_ties_by_lowest_id(spark):
    counts = spark.sql(
        "VALUES (5, 1, 3), (4, 1, 3), (3, 1, 2), (9, 2, 1) AS counts(a_id, b_id, count)"
    )
    assert sorted(build_vocabulary_map(counts).collect()) == [
        (1, 4, 8, 0.375),
        (2, 9, 1, 1.0),
    ]
