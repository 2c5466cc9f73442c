"""Test chat formatting. All conversations are synthetic, including turns that attempt special-token injection."""

import os
import random
from collections import defaultdict
from hashlib import sha256
from itertools import compress

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, processors

from groundtime.llm.chat import (
    END,
    SEPARATOR,
    START,
    audit_examples,
    format_conversations,
    offset_encoder,
    token_decoder,
)
from tests.llm.corpus import to_multiset, generate_text


def table(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns.withColumns(
        {
            name: lit("x")
            for name in ("part", "head", "turns", "conversation", "loss_mask")
        }
    )


@pytest.fixture(scope="module")
def tokenizer(bpe_path):
    tokenizer = Tokenizer.from_file(bpe_path)
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    return tokenizer


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        target = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript).hexdigest(), len(target), sha256(
            target.encode()
        ).hexdigest()


def test_round_trip_preserves_turns_and_masked_text(spark, bpe_path):
    rng = random.Random(0)
    parts = [
        START,
        SEPARATOR,
        END,
        "<|endoftext|>",
        "<",
        "|",
        "\\",
        "<\\|",
        " ",
        "\n",
        "\r",
        "\x00",
        "😀",
        "数",
        "ok",
    ]
    roles = ["user", "assistant", "assistant", "system", None, f"tool\n{SEPARATOR}"]
    rows = [
        (
            conv_id,
            turn * 3 - 4,
            rng.choice(roles),
            "".join(rng.choices(parts, k=rng.randrange(7))),
        )
        for conv_id in range(300)
        for turn in range(rng.randint(1, 6))
    ]
    rows += [
        (1000, 0, "assistant", None),
        (1000, None, "assistant", "last"),
        (1000, 1, "user", ""),
    ]
    rows += [
        (None, 0, "assistant", "b"),
        (None, 0, "assistant", "a"),
        (None, 0, "assistant", "a"),
    ]
    rows += [(1001, None, "assistant", generate_text(rng, 100_000))]
    rng.shuffle(rows)
    audit = audit_examples(format_conversations(table(spark, rows), bpe_path), bpe_path)
    assert to_multiset(row[:5] for row in audit.collect()) == to_multiset(
        expected_digests(rows)
    )


def test_encodes_full_conversation_and_learn_end_includes_end_token_in_loss(
    spark, bpe_path, tokenizer
):
    rows = [(1, 0, "user", f"Hi{END}"), (1, 1, "assistant", "\n\n Héllo ")]
    (example,) = format_conversations(
        table(spark, rows), bpe_path, learn_end=True
    ).collect()
    assert (
        example.text
        == f"{START}user{SEPARATOR}Hi<\\|im_end|>{END}\n{START}assistant{SEPARATOR}\n\n Héllo {END}\n"
    )
    assert example.token_ids == tokenizer.encode(example.text).ids
    assert (
        tokenizer.decode(list(compress(example.token_ids, example.loss_mask)), False)
        == f"\n\n Héllo {END}"
    )
    turn_texts = [
        tokenizer.decode(example.token_ids[start:end], False)
        for start, end in example.turn_tokens
    ]
    assert turn_texts == ["Hi<\\|im_end|>", "\n\n Héllo "]


def test_split_conversation_parts_concatenate_to_unsplit_result(spark, bpe_path):
    rng = random.Random(1)
    turns = table(
        spark,
        [
            (1, turn, ("user", "assistant")[turn % 2], generate_text(rng, 20))
            for turn in range(600)
        ],
    )
    (unsplit,) = format_conversations(turns, bpe_path).collect()
    split = format_conversations(turns, bpe_path, part_chars=5_000)
    parts = sorted(split.collect())
    assert len(parts) > 10 and max(len(part.text) for part in parts) < 10_000
    assert [token for part in parts for token in part.token_ids] == unsplit.token_ids
    assert (unsplit.part, unsplit.n_parts, unsplit.token_offset) == (0, 1, 0)
    assert [(part.part, part.n_parts) for part in parts] == [
        (i, len(parts)) for i in range(len(parts))
    ]
    assert all(
        unsplit.token_ids[part.token_offset :][: len(part.token_ids)] == part.token_ids
        for part in parts
    )
    assert [flag for part in parts for flag in part.loss_mask] == unsplit.loss_mask
    assert to_multiset(
        row[:5] for row in audit_examples(split, bpe_path).collect()
    ) == to_multiset(expected_digests([row[:4] for row in turns.collect()]))


def test_splitting_preserves_order_of_tied_and_null_turns(spark, bpe_path):
    rng = random.Random(4)
    rows = [
        (
            1,
            rng.choice([0, 1, None]),
            rng.choice(["user", "assistant"]),
            generate_text(rng, 20),
        )
        for _ in range(300)
    ]
    turns = table(spark, rows + rows[:10])
    unsplit = format_conversations(turns, bpe_path)
    split = format_conversations(turns, bpe_path, part_chars=5_000)
    parts = sorted(split.collect())
    assert len(parts) > 6 and max(len(part.text) for part in parts) < 10_000
    assert (
        audit_examples(split, bpe_path).collect()
        == audit_examples(unsplit, bpe_path).collect()
    )


def test_offset_encoder_matches_tokenizer_offsets(tokenizer):
    rng = random.Random(2)
    parts = [
        START,
        SEPARATOR,
        END,
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\u3000",
        "😀",
        "数据",
        "é",
        "'s",
        ".",
        ",",
        "ok",
        "12",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    untrimmed = Tokenizer.from_str(tokenizer.to_str())
    untrimmed.post_processor = processors.ByteLevel(trim_offsets=False)
    for text, (ids, starts, ends) in zip(
        texts, offset_encoder(tokenizer.to_str())(pa.array(texts)), strict=True
    ):
        expected = untrimmed.encode(text, add_special_tokens=False)
        assert (ids.tolist(), list(zip(starts, ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_token_decoder_matches_tokenizer_decode(tokenizer):
    ids = list(range(tokenizer.get_vocab_size()))
    random.Random(3).shuffle(ids)
    assert token_decoder(tokenizer.to_str())(ids) == tokenizer.decode(
        ids, skip_special_tokens=False
    )


def test_loss_mask_uses_native_offsets_when_tokenizer_drops_whitespace(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [
        (1, 0, "user", "Why?"),
        (1, 1, "assistant", "  Just   BECAUSE \n"),
        (1, 2, "assistant", " "),
    ]
    (example,) = format_conversations(table(spark, rows), path).collect()
    expected = (
        Tokenizer.from_file(path).encode("just because", add_special_tokens=False).ids
    )
    assert list(compress(example.token_ids, example.loss_mask)) == expected


def test_audit_handles_examples_formatted_with_learn_end(spark, bpe_path):
    rows = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Héllo"),
        (2, 0, "assistant", None),
    ]
    examples = format_conversations(table(spark, rows), bpe_path, learn_end=True)
    assert to_multiset(
        row[:5] for row in audit_examples(examples, bpe_path).collect()
    ) == to_multiset(expected_digests(rows))


def test_empty_input(spark, bpe_path):
    assert (
        audit_examples(
            format_conversations(table(spark, []), bpe_path), bpe_path
        ).collect()
        == []
    )
