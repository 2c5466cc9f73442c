"""Count the tokens in a corpus and pack them into training sequences.

Both jobs split text only at guaranteed token boundaries and cache the result for each word, so most words
cost a single dictionary lookup.
"""

import os
import re
from array import array
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import batched, groupby, pairwise
from math import ceil, inf, log
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from groundtime.llm.texts import iter_text_slices, text_udf, get_utf8_buffer
from groundtime.runtime.workers import ship_package

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 48


class _WordCache(dict):
    """Memoizes ``compute`` for short words. Evicts the newest half when full, since common words appear first."""

    def __init__(
        self, compute: Callable[[str], object], capacity: int = _MAX_CACHED_WORDS
    ):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, word: str):
        result = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 2):
                    self.popitem()
            self[word] = result
        return result


# Token counts

# A unigram tokenizer scores an unknown character as its minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
# Text may be split before these characters if the vocabulary allows it. The first represents a space.
_BOUNDARY_CHARS = "▁\n.,"


class UnigramCounter:
    """Counts the tokens in a text's best unigram segmentation without materializing them."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        self._words = self._word_pattern(scores)
        self._counts = _WordCache(self.viterbi)

    def _word_pattern(self, pieces: Iterable[str]) -> re.Pattern:
        """Build a regex that splits before each run of boundary characters, chosen so that no piece spans a split."""
        predecessors = defaultdict(set)
        for piece in pieces:
            for prev_char, next_char in pairwise(piece):
                predecessors[next_char].add(prev_char)
        boundary_chars = set()
        for seed in _BOUNDARY_CHARS:
            closure = {seed}
            while (
                new_chars := set().union(*(predecessors[char] for char in closure))
                - closure
            ):
                closure |= new_chars
            # Without byte fallback, adjacent unknown characters merge into one token and must not be split.
            if not any(map(str.isalpha, closure)) and (
                self._byte_fallback or closure <= self._characters
            ):
                boundary_chars |= closure
        char_class = re.escape("".join(sorted(boundary_chars)))
        return re.compile(
            f"[{char_class}]+[^{char_class}]*|[^{char_class}]+"
            if boundary_chars
            else "(?s).+"
        )

    def viterbi(self, text: str) -> int:
        """Return the token count of the best path, tracking counts alongside scores to avoid backtracking.

        Matches are ordered by end position, longest first, and only a strictly higher score replaces the
        current best. Ties therefore go to the path with the longest final piece, as in the reference tokenizers.
        """
        path_scores, path_counts = [0.0], [0]
        prev_unknown = False
        matches = self._matcher.iter(text)
        match = next(matches, None)
        for position, char in enumerate(text):
            best_score, count = -inf, 0
            while match and match[0] == position:
                length, score = match[1]
                if (candidate_score := path_scores[-length] + score) > best_score:
                    best_score = candidate_score
                    count = path_counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                char not in self._characters
                and path_scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                best_score = path_scores[-1] + self._unknown_score
                count = path_counts[-1] + (
                    len(char.encode()) if self._byte_fallback else not prev_unknown
                )
            prev_unknown = is_unknown
            path_scores.append(best_score)
            path_counts.append(count)
        return path_counts[-1]

    def count(self, normalized_text: str) -> int:
        """Return the token count of a text that the tokenizer has already normalized."""
        return sum(map(self._counts.__getitem__, self._words.findall(normalized_text)))


def get_unigram_scores(model: SentencePieceProcessor, ranked: bool) -> dict[str, float]:
    """Return the log-probability of each non-special piece in a SentencePiece model.

    A BPE model stores ranks instead. Set ``ranked`` to convert them to probabilities using Zipf's law.
    """
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    if not ranked:
        return {
            model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in ids
        }
    harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
    by_rank = enumerate(sorted(ids, key=model.get_score, reverse=True), start=1)
    # float32 scores sum exactly in float64, so a word's best path does not depend on its position in the text.
    return {
        model.id_to_piece(piece_id): float(np.float32(-log(rank * harmonic_sum)))
        for rank, piece_id in by_rank
    }


@lru_cache(maxsize=1)
def _load_unigram_tokenizer(
    model_file: bytes, ranked: bool
) -> tuple[SentencePieceProcessor, UnigramCounter]:
    model = SentencePieceProcessor(model_proto=model_file)
    return model, UnigramCounter(
        get_unigram_scores(model, ranked), any(map(model.is_byte, range(len(model))))
    )


def count_tokens(docs: DataFrame, model_path: str, ranked: bool = False) -> DataFrame:
    """Add an ``n_tokens`` column using a SentencePiece unigram model, without a shuffle.

    Set ``ranked`` to treat a BPE model's pieces as a unigram vocabulary. The counts are then exact for that
    vocabulary, but only approximate those of the BPE tokenizer itself.

    Null or empty text has zero tokens, and long text is not truncated. Control strings such as ``<s>`` are
    treated as plain text. All rows and columns are preserved, including nulls and duplicates, but an existing
    ``n_tokens`` column is overwritten.
    """
    spark = docs.sparkSession
    model_file = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    def count_batch(texts: pa.Array) -> pa.Array:
        model, counter = _load_unigram_tokenizer(model_file.value, ranked)
        return pa.array(
            [counter.count(model.normalize(text)) for text in texts.to_pylist()],
            pa.int64(),
        )

    return docs.withColumn("n_tokens", text_udf(spark, count_batch, "long")("text"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, using the 32,000 SentencePiece pieces as a unigram vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    return count_tokens(docs, model_path, ranked=True).select("doc_id", "n_tokens")


def write_token_counts(
    spark: SparkSession, data_dir: str, output: str, tokenizer_dir: str | None = None
) -> None:
    """Write each document's id, language, source and token count, for planning a training data mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    count_tokens(docs, model_path, ranked=True).select(
        "doc_id", "lang", "source", "n_tokens"
    ).write.parquet(output)


# Packing

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_BYTES = 4
# Estimated per-row overhead excluding the text, and the target input size per task.
_ROW_BYTES, _TASK_BYTES = 64, 256 << 20

SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(
            pa.struct(
                dict.fromkeys(
                    ["doc_id", "doc_tokens", "start", "length", "offset"], pa.int64()
                )
            )
        ),
    }
)

_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# A byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]


class Piece(NamedTuple):
    """A contiguous span of one document's tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    token_ids: bytes


def pack_sum_of_squares(
    pieces: Iterable[Piece], capacity: int
) -> Iterator[list[Piece]]:
    """Pack pieces into windows of ``capacity`` tokens with online Sum-of-Squares bin packing (Csirik et al., 2006).

    ``level_counts[h]`` is the number of open windows holding ``h`` tokens. Each piece is placed to minimize the sum
    of squared counts, with ties going to the fullest window. This keeps gaps of every size available, so most
    pieces find an exact fit. Full windows are yielded immediately and the rest once the input is exhausted.
    """
    level_counts = np.zeros(capacity + 1, np.int64)
    open_windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
    for piece in pieces:
        max_level = capacity - piece.length
        source_counts = level_counts[: max_level + 1]
        target_counts = level_counts[piece.length :]
        removal_cost = np.where(source_counts > 0, 1 - 2 * source_counts, inf)
        insertion_cost = 2 * target_counts + 1
        # New and full windows do not contribute to the sum of squares.
        removal_cost[0] = insertion_cost[max_level] = 0
        level = max_level - int(np.argmin((removal_cost + insertion_cost)[::-1]))

        window = []
        if level:
            window = open_windows[level].pop()
            level_counts[level] -= 1
        window.append(piece)
        if level == max_level:
            yield window
        else:
            open_windows[level + piece.length].append(window)
            level_counts[level + piece.length] += 1
    for windows in reversed(open_windows):
        yield from windows


def fill_window_gaps(
    windows: Iterable[list[Piece]], capacity: int, max_gap: int
) -> Iterator[list[Piece]]:
    """Fill end-of-stream gaps larger than ``max_gap`` by moving or splitting pieces from the emptiest windows."""

    def get_gap(window: list[Piece]) -> int:
        return capacity - sum(piece.length for piece in window)

    underfilled = deque()
    for window in windows:
        if get_gap(window) > max_gap:
            underfilled.append(window)
        else:
            yield window
    while underfilled:
        window = underfilled.popleft()
        while underfilled and (gap := get_gap(window)) > max_gap:
            doc_id, doc_tokens, start, length, ids = underfilled[-1].pop()
            window.append(
                Piece(
                    doc_id, doc_tokens, start, min(length, gap), ids[: gap * ID_BYTES]
                )
            )
            if length > gap:
                underfilled[-1].append(
                    Piece(
                        doc_id,
                        doc_tokens,
                        start + gap,
                        length - gap,
                        ids[gap * ID_BYTES :],
                    )
                )
            elif not underfilled[-1]:
                underfilled.pop()
        yield window


def _find_safe_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where byte-level BPE always starts a token, regardless of the wider context.

    These are a space or newline after non-whitespace, a visible character following such a newline, and a
    period or comma after a letter.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    after_visible = (prev1 > 32) & (
        (prev1 < 128) | (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = ((prev1 | 32) >= ord("a")) & ((prev1 | 32) <= ord("z"))
    line_break = after_visible & (data == ord("\n"))
    mask = (
        line_break
        | after_visible & (data == ord(" "))
        | after_letter & ((data == ord(".")) | (data == ord(",")))
    )
    mask[1:] |= line_break[:-1] & (data[1:] > 32) & (data[1:] < 128)
    return mask


def make_word_encoder(
    encode_word: Callable[[str], list[int]],
    find_boundaries: Callable[[np.ndarray], np.ndarray],
    cached_words: int,
) -> Callable[[pa.Array], list[bytes]]:
    """Build a caching encoder that splits texts into words with ``find_boundaries`` and returns serialized ids."""
    cache = _WordCache(
        lambda word: array("I", encode_word(word)).tobytes(), cached_words
    )

    def encode(texts: pa.Array) -> list[bytes]:
        data, offsets = get_utf8_buffer(texts)
        is_boundary = np.append(find_boundaries(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = pa.array(
            list(
                map(cache.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))
            ),
            pa.binary(),
        )
        ids_per_text = pa.ListArray.from_arrays(
            np.searchsorted(boundaries, offsets), ids.take(words.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    return encode


@lru_cache(maxsize=1)
def bpe_encoder(
    definition: str, cached_words: int = _MAX_CACHED_WORDS
) -> Callable[[pa.Array], list[bytes]]:
    """Build a batch encoder from the JSON definition of a byte-level BPE tokenizer."""
    tokenizer = Tokenizer.from_str(definition)
    apply_merges = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        # Plain words need no pre-tokenization, and applying the merges directly is twice as fast.
        if _PLAIN_WORD_PATTERN.fullmatch(word):
            return [
                token.id
                for token in apply_merges(
                    word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return make_word_encoder(encode_word, _find_safe_token_boundaries, cached_words)


def is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether word-by-word encoding with ``bpe_encoder`` produces the same ids as this tokenizer."""
    pre_tokenizer = tokenizer.pre_tokenizer
    spans_boundary = any(
        token.lstrip or token.rstrip or re.search(r"[\s.,]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    splits_words = (
        getattr(pre_tokenizer, "use_regex", False)
        and not pre_tokenizer.add_prefix_space
    )
    return splits_words and not tokenizer.normalizer and not spans_boundary


def get_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level tokenizer, indexed by token id."""
    code_point_to_byte = {
        code_point: byte for byte, code_point in enumerate(_BYTE_TO_CODE_POINT)
    }
    added_tokens = tokenizer.get_added_tokens_decoder()
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        (
            token.encode()
            if token_id in added_tokens
            else token.translate(code_point_to_byte).encode("latin-1")
        )
        for token_id, token in enumerate(tokens)
    ]


def load_byte_level_definition(tokenizer_path: str) -> str:
    """Load a tokenizer's JSON definition, validating that word-by-word encoding produces the same ids."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if not is_plain_byte_level(tokenizer):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def _pack_buckets(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    capacity: int,
    max_gap: int,
    end_id: int,
    pad_id: int,
) -> Iterator[pa.RecordBatch]:
    """Encode, split and pack ``(lane, doc_id, text)`` rows. Input must be sorted by ``lane``, the bucket id."""
    encode = bpe_encoder(definition.value)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    pad_bytes = pad_id.to_bytes(ID_BYTES, "little")

    def iter_encoded_rows() -> Iterator[tuple]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                bucket_ids, doc_ids, texts = batch[row_slice].columns
                yield from zip(
                    bucket_ids.to_pylist(), doc_ids.to_pylist(), encode(texts)
                )

    def split_documents(documents: Iterable[tuple]) -> Iterator[Piece]:
        for _, doc_id, encoded in documents:
            ids = encoded + end_bytes
            doc_tokens = len(ids) // ID_BYTES
            for start in range(0, doc_tokens, capacity):
                length = min(capacity, doc_tokens - start)
                yield Piece(
                    doc_id,
                    doc_tokens,
                    start,
                    length,
                    ids[start * ID_BYTES : (start + length) * ID_BYTES],
                )

    def build_sequence(sequence_id: int, window: list[Piece]) -> tuple:
        spans, n_tokens = [], 0
        for piece in window:
            spans.append(
                (piece.doc_id, piece.doc_tokens, piece.start, piece.length, n_tokens)
            )
            n_tokens += piece.length
        padding = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
        return (
            sequence_id,
            n_tokens,
            b"".join(piece.token_ids for piece in window) + pad_bytes * padding,
            spans,
        )

    for bucket_id, documents in groupby(iter_encoded_rows(), itemgetter(0)):
        packed = fill_window_gaps(
            pack_sum_of_squares(split_documents(documents), capacity), capacity, max_gap
        )
        for windows in batched(enumerate(packed, start=bucket_id << 32), 512):
            sequences = pa.array(
                [build_sequence(*entry) for entry in windows],
                pa.struct(SEQUENCE_SCHEMA),
            )
            yield pa.RecordBatch.from_struct_array(sequences)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    max_gap: int = 128,
    end_id: int = 0,
    pad_id: int = 0,
    lane_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack a corpus into sequences of at most ``capacity`` tokens.

    Longer documents are split into full sequences and a remainder. Other documents are split only to fill gaps
    of more than ``max_gap`` tokens at the end of a bucket; set ``max_gap`` to ``capacity`` to disable this.

    Each document is followed by ``end_id``. An output row holds a sequence's ``token_ids``, its non-padding token
    count ``n_tokens``, and its ``pieces``. Sequences are padded to ``capacity`` unless their length is a power of
    two. Documents are hashed into buckets of about ``lane_bytes`` of text. Each bucket is packed as one stream in
    hash order, and a task packs one or more buckets. The result is therefore independent of input partitioning
    and cluster size, and deterministic across task retries.

    Null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are packed normally, once
    each. Empty input produces no sequences, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(
        load_byte_level_definition(tokenizer_path)
    )
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)).first()[0]
        or 0
    )
    n_buckets = max(ceil(total_bytes / lane_bytes), 1)
    n_partitions = min(
        n_buckets,
        max(ceil(total_bytes / _TASK_BYTES), 4 * spark.sparkContext.defaultParallelism),
    )

    text = make_valid_utf8(coalesce("text", lit("")))
    bucketed_df = (
        docs.select(
            col("doc_id").cast("long"),
            text.alias("text"),
            xxhash64("doc_id", "text").alias("turn"),
        )
        .withColumn("lane", pmod("turn", lit(n_buckets)).cast("int"))
        .repartitionById(n_partitions, col("lane") % n_partitions)
        .sortWithinPartitions("lane", "turn", "doc_id")
        .select("lane", "doc_id", "text")
    )
    pack = partial(
        _pack_buckets,
        definition=definition,
        capacity=capacity,
        max_gap=max_gap,
        end_id=end_id,
        pad_id=pad_id,
    )
    return bucketed_df.mapInArrow(pack, from_arrow_schema(SEQUENCE_SCHEMA))


def build_piece_index(sequences: DataFrame) -> DataFrame:
    """Return one row per document piece with its location in the packed sequences, token ids and CRC32 checksum."""
    piece_token_ids = substring(
        "token_ids",
        (col("offset") * ID_BYTES + 1).cast("int"),
        (col("length") * ID_BYTES).cast("int"),
    )
    return (
        sequences.select("sequence_id", "token_ids", inline("pieces"))
        .withColumn("token_ids", piece_token_ids)
        .withColumn("ids_crc32", crc32("token_ids"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "token_ids",
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 byte-level BPE tokens and return the piece index."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return build_piece_index(pack_documents(docs, tokenizer_path)).drop("token_ids")


def write_sequences(
    spark: SparkSession, data_dir: str, output: str, tokenizer_dir: str | None = None
) -> None:
    """Write all documents as sequences of 1,024 byte-level BPE tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pack_documents(docs, tokenizer_path).write.parquet(output)
