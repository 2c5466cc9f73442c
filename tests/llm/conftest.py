import os
import random

import pytest

from tests.llm.corpus import documents, generate_text


@pytest.fixture(scope="session")
def bpe_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def pieces_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def odd_rows():
    """Edge-case rows: null, empty, blank and very long texts, null ids, a duplicate row and an id with two texts."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 80)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, generate_text(rng, 200_000)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, generate_text(rng, 70)),
        (9006, generate_text(rng, 90)),
        (None, generate_text(rng, 60)),
        (None, None),
        (-7, "Ünï cödé 😀 数据 İß \x00 <|endoftext|> end"),
        (9007, "x" * 20_000),
    ]


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
