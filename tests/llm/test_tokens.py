import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from groundtime.llm import tokens
from tests.llm.corpus import to_multiset, documents, generate_text

# Integer scores over a small alphabet produce frequent ties between segmentations of different lengths.
vocabularies = st.dictionaries(
    st.text("ab▁.", min_size=1, max_size=4), st.integers(-4, -1).map(float), min_size=1
)
BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]


def make_unigram_tokenizer(scores, byte_fallback):
    return Tokenizer(
        Unigram(
            [("<unk>", 0.0), *BYTE_PIECES * byte_fallback, *scores.items()],
            0,
            byte_fallback,
        )
    )


def make_sentencepiece_model(scores):
    """Serialise a synthetic unigram model in the SentencePiece protobuf format."""

    def encode_piece(text, score, piece_type):
        body = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + b"\x15"
            + struct.pack("<f", score)
        )
        return bytes([0x0A, len(body) + 2]) + body + bytes([0x18, piece_type])

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )


@settings(max_examples=500, deadline=None)
@given(vocabularies, st.text("aaabbb▁▁.é\n😀", max_size=40), st.booleans())
def test_counts_match_tokenizer_on_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    expected = len(make_unigram_tokenizer(scores, byte_fallback).encode(text).ids)
    assert tokens.UnigramCounter(scores, byte_fallback).count(text) == expected


def test_segmentation_ties_prefer_longest_last_piece():
    assert (
        tokens.UnigramCounter({"a": -1.0, "b": -1.0, "ab": -2.0}, False).count("abab")
        == 2
    )


def test_counts_match_sentencepiece_unigram_model(spark, tmp_path):
    rng = random.Random(3)
    pieces = [
        "▁",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
            for _ in range(60)
        ),
    ]
    (tmp_path / "unigram.model").write_bytes(
        make_sentencepiece_model({piece: -rng.randint(1, 4) for piece in pieces})
    )
    model = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    rows = [
        (doc_id, "".join(rng.choices("aabbcc  zé", k=rng.randrange(80))))
        for doc_id in range(400)
    ]
    counts_df = tokens.count_tokens(
        documents(spark, rows), str(tmp_path / "unigram.model")
    )
    expected = [(doc_id, len(model.encode(text))) for doc_id, text in rows]
    assert to_multiset(counts_df.select("doc_id", "n_tokens").collect()) == to_multiset(
        expected
    )


def test_count_tokens_handles_edge_cases_with_ranked_pieces(
    spark, odd_rows, no_documents, pieces_path
):
    model = SentencePieceProcessor(model_file=pieces_path)
    tokenizer = make_unigram_tokenizer(
        tokens.get_unigram_scores(model, ranked=True), True
    )
    expected = [
        (doc_id, len(tokenizer.encode(model.normalize(text or "")).ids))
        for doc_id, text in odd_rows
    ]
    counts_df = tokens.count_tokens(
        documents(spark, odd_rows), pieces_path, ranked=True
    )
    assert to_multiset(counts_df.select("doc_id", "n_tokens").collect()) == to_multiset(
        expected
    )
    assert tokens.count_tokens(no_documents, pieces_path, ranked=True).collect() == []


def test_per_word_encoding_matches_full_text_encoding(bpe_path):
    tokenizer = Tokenizer.from_file(bpe_path)
    encode = tokens.bpe_encoder(Path(bpe_path).read_text())
    spaces = "\t\r\x1c\x85\xa0 ᠎ ​　   \n\n\n"
    parts = [*spaces, *"aZé1.,'\x7f数😀×я", "'s", "the", "<|endoftext|>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(50_000)]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encode(pa.array(texts))
    ] == expected
    assert encode(pa.array(["", ""])) == [b"", b""]


def sum_of_squares(bin_loads, capacity):
    return sum(
        count**2 for load, count in Counter(bin_loads).items() if 0 < load < capacity
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_packing_assigns_each_piece_to_bin_minimising_sum_of_squares(lengths):
    bin_loads = []
    for length in lengths:
        bins = [*bin_loads, 0]
        candidates = [
            (load, [*bins[:i], load + length, *bins[i + 1 :]])
            for i, load in enumerate(bins)
        ]
        _, _, best_loads = min(
            (sum_of_squares(new_loads, 12), -load, new_loads)
            for load, new_loads in candidates
            if load + length <= 12
        )
        bin_loads = [load for load in best_loads if load]
    windows = tokens.pack_sum_of_squares(
        (tokens.Piece(0, length, 0, length, b"") for length in lengths), 12
    )
    assert sorted(
        sum(piece.length for piece in window) for window in windows
    ) == sorted(bin_loads)


@pytest.fixture(scope="module")
def short_rows():
    rng = random.Random(0)
    return [
        (doc_id, generate_text(rng, rng.randrange(1, 80))) for doc_id in range(1500)
    ]


def test_edge_case_rows_are_packed_once_and_split_only_above_capacity(
    spark, short_rows, odd_rows, bpe_path
):
    tokenizer = Tokenizer.from_file(bpe_path)
    expected = []
    for doc_id, text in short_rows + odd_rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = {start: ids[start : start + 128] for start in range(0, len(ids), 128)}
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk.tobytes()), len(ids))
            for start, chunk in chunks.items()
        ]
    packed_df = tokens.pack_documents(
        documents(spark, short_rows + odd_rows), bpe_path, capacity=128, max_gap=128
    )
    assert to_multiset(
        piece[:5] for piece in tokens.build_piece_index(packed_df).collect()
    ) == to_multiset(expected)


def test_sequences_are_nearly_full_and_independent_of_partitioning(
    spark, short_rows, no_documents, bpe_path
):
    pack = partial(
        tokens.pack_documents,
        tokenizer_path=bpe_path,
        capacity=128,
        max_gap=16,
        lane_bytes=170_000,
    )
    packed_df = pack(documents(spark, short_rows))
    sequences = sorted(packed_df.collect())
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for _, n_tokens, token_ids, pieces in sequences:
        assert [*(piece.offset for piece in pieces), n_tokens] == [
            0,
            *np.cumsum([piece.length for piece in pieces]),
        ]
        assert (
            len(token_ids) == 4 * (n_tokens if n_tokens.bit_count() == 1 else 128)
            and n_tokens <= 128
        )
    bin_loads = [
        sequence.n_tokens for sequence in sequences if sequence.pieces[0].length < 128
    ]
    assert sum(bin_loads) > 0.95 * 128 * len(bin_loads)
    assert sum(n_tokens < 128 - 16 for n_tokens in bin_loads) <= 3

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(bpe_path)
    for piece in sorted(tokens.build_piece_index(packed_df).collect()):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in short_rows
    }

    assert (
        sorted(pack(documents(spark, short_rows[::-1], partitions=7)).collect())
        == sequences
    )
    assert pack(no_documents).collect() == []


def test_long_documents_are_packed_across_multiple_partitions(spark, bpe_path):
    text = generate_text(random.Random(1), 3000)
    rows = [(doc_id, text[: len(text) - 37 * doc_id]) for doc_id in range(200)]
    packed_df = tokens.pack_documents(
        documents(spark, rows), bpe_path, lane_bytes=1 << 20
    )
    partition_ids, token_counts = zip(
        *packed_df.select(spark_partition_id(), "n_tokens").collect()
    )
    assert len(set(partition_ids)) == 3 and sum(token_counts) > 0.98 * 1024 * len(
        token_counts
    )


def test_rejects_tokenizer_incompatible_with_per_word_encoding(no_documents):
    with pytest.raises(ValueError):
        tokens.pack_documents(
            no_documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
