"""Test cross-tokenizer alignment against a per-document reference that calls the tokenizers directly."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from groundtime.llm import alignment
from tests.llm.corpus import to_multiset, documents

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}
EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces  ",
    "a\n\n\nb\r\n",
    "low ▁ line",
    "<s> <unk> </s> <0x41>",
    "it's ﬁne é 𝒳",
    "1234 5",
]


@pytest.fixture(scope="module")
def groups_of(bpe_path, pieces_path):
    bpe = Tokenizer.from_file(bpe_path)
    sp = SentencePieceProcessor(model_file=pieces_path)
    bpe.encode_special_tokens = True

    def piece_to_bytes(token):
        piece = sp.id_to_piece(token)
        return (
            bytes([int(piece[3:5], 16)])
            if sp.is_byte(token)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        if not text:
            return []
        ids = bpe.encode(" " + text, add_special_tokens=False).ids, sp.encode(text)
        decoded = [
            bytes(map(CHAR_TO_BYTE.get, bpe.id_to_token(token))) for token in ids[0]
        ], list(map(piece_to_bytes, ids[1]))
        if any(b"".join(side) != f" {text}".encode() for side in decoded):
            return []
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
            for side in decoded
        )
        bounds = sorted(a_ends.keys() & b_ends.keys())
        return [
            (ids[0][a_ends[s] : a_ends[e]], ids[1][b_ends[s] : b_ends[e]])
            for s, e in zip(bounds, bounds[1:])
        ]

    return align_text


def expected_summaries(rows, groups_of):
    grouped = [(doc_id, groups_of(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in grouped for a, b in groups)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    for doc_id, groups in grouped:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        link_counts = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        n_tokens = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        stats = sum(count == max_count for count, max_count in link_counts), sum(
            count for count, _ in link_counts
        )
        yield doc_id, *n_tokens, len(groups), len(
            groups
        ), *stats, serialized and sha256(serialized.encode()).hexdigest()


def test_token_alignment_matches_reference(spark, tiny_dir, groups_of):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    expected = expected_summaries(zip(table["doc_id"], table["text"]), groups_of)
    assert to_multiset(
        alignment.token_alignment(spark, tiny_dir).collect()
    ) == to_multiset(expected)


def test_alignment_handles_edge_cases(
    spark, odd_rows, groups_of, bpe_path, pieces_path
):
    rows = [*odd_rows, *enumerate(EDGE_CASE_TEXTS)]
    invalid_utf8 = documents(spark, [(77, "")]).withColumn(
        "text", lit(b"a\xff").cast("string")
    )
    aligned = alignment.align_tokens(
        documents(spark, rows).union(invalid_utf8), bpe_path, pieces_path
    )
    actual = alignment.summarise_alignment(
        aligned, alignment.count_links(aligned)
    ).collect()
    assert to_multiset(actual) == to_multiset(
        expected_summaries([*rows, (77, None)], groups_of)
    )
    assert {row.doc_id for row in actual if not row.n_groups} == {
        9001,
        9002,
        None,
        77,
        EDGE_CASE_TEXTS.index("low ▁ line"),
    }

    row = aligned.filter(col("doc_id") == 5).first()
    bounds = [np.flatnonzero(list(ends))[:-1] + 1 for ends in (row.a_ends, row.b_ends)]
    sides = map(
        np.split,
        (np.frombuffer(ids, f"<u{row.id_bytes}") for ids in (row.a_ids, row.b_ids)),
        bounds,
    )
    assert [(list(a), list(b)) for a, b in zip(*sides)] == groups_of(EDGE_CASE_TEXTS[5])


def test_tied_pairs_all_rank_best_and_unseen_pairs_have_zero_count(spark):
    def make_row(a_ids, b_ids):
        return (
            1,
            4,
            *(np.array(ids, "<u4").tobytes() for ids in (a_ids, b_ids)),
            *[b"\1" * len(a_ids)] * 2,
        )

    cols = alignment.ALIGNMENT_SCHEMA.names
    counts = alignment.count_links(
        spark.createDataFrame([make_row([1, 1, 2, 2, 3], [9] * 5)], cols)
    )
    assert sorted(counts.collect()) == [
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 9, 1, False),
    ]
    summary = alignment.summarise_alignment(
        spark.createDataFrame([make_row([2, 3], [9, 9]), make_row([4], [9])], cols),
        counts,
    )
    assert sorted(summary.select("n_links", "n_best", "count_sum").collect()) == [
        (1, 0, 0),
        (2, 1, 3),
    ]


def test_alignment_handles_empty_input_and_null_text(spark, bpe_path, pieces_path):
    for rows in ([], [(1, None)]):
        aligned = alignment.align_tokens(documents(spark, rows), bpe_path, pieces_path)
        actual = alignment.summarise_alignment(
            aligned, alignment.count_links(aligned)
        ).collect()
        assert actual == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)


def test_sentencepiece_per_word_encoding_matches_full_text_encoding(pieces_path):
    reference = SentencePieceProcessor(model_file=pieces_path)
    adapter = alignment._build_sentencepiece_adapter(reference.serialized_model_proto())
    pieces = strategies.sampled_from(
        [
            " ",
            "  ",
            "\n",
            "the",
            "ing",
            ".",
            "),",
            "é",
            "数据",
            "😀",
            "\r",
            "12",
            "\x00",
        ]
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        strategies.lists(
            pieces | strategies.characters(codec="utf-8", exclude_characters="▁"),
            min_size=1,
        )
    )
    def check_encoding(parts):
        (encoded,) = adapter.encode(pa.array([" " + "".join(parts)]))
        assert np.frombuffer(encoded, "<u4").tolist() == reference.encode(
            "".join(parts)
        )

    check_encoding()
