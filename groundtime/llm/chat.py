"""Convert conversations into training examples with an assistant-only loss mask.

Each conversation is rendered in full and encoded once, so its tokens match what the model sees at inference time.
The encoding includes each token's character offsets, and a binary search over them finds each turn's token span.

Each turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>`` plus a newline. Control tokens surround the
text, so no token can cross its boundaries. In roles and texts, ``<|`` and its already escaped forms are escaped by
inserting a backslash after ``<``. This prevents control token injection and is fully reversible.
"""

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import batched, groupby, islice
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from groundtime.llm.texts import text_udf
from groundtime.llm.tokens import bpe_encoder, is_plain_byte_level, get_token_bytes
from groundtime.operators.ordered import CHUNK_COLUMN, chunk_by_range
from groundtime.runtime.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
LOSS_ROLE = "assistant"

_TURN_PATTERN = re.compile(
    f"(?s){re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}\n"
)
# In UTF-8, every byte after a character's first byte falls in this range.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_ENCODED_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "turn_tokens": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
_DECODED_SCHEMA = pa.schema(
    {
        "said": pa.binary(),
        "learned": pa.binary(),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
    }
)
_DIGEST_SCHEMA = _DECODED_SCHEMA.insert(0, pa.field("conv_id", pa.int64()))

# Token ids, start character offsets and end character offsets for one text.
Encoding = tuple[np.ndarray, np.ndarray, np.ndarray]


def _escape_control_tokens(column: str) -> Column:
    return regexp_replace(
        make_valid_utf8(coalesce(column, lit(""))), r"<(?=\\*+\|)", r"<\\"
    )


def unescape(text: str) -> str:
    """Reverse control token escaping in a role or text from a rendered conversation."""
    return re.sub(r"<\\(?=\\*+\|)", "<", text)


def _build_chat_tokenizer_json(tokenizer_path: str) -> str:
    """Return the tokenizer as JSON, with the chat template's control tokens added."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if not all(
        token.content.startswith("<|")
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        raise ValueError(
            f"{tokenizer_path} has control tokens that do not start with '<|' and would not be escaped."
        )
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


_tokenizer = lru_cache(maxsize=1)(Tokenizer.from_str)


@lru_cache(maxsize=1)
def offset_encoder(definition: str) -> Callable[[pa.Array], Iterator[Encoding]]:
    """Build an encoder that yields token ids and character offsets, given a tokenizer's JSON definition.

    Byte-level tokens cover the text contiguously, so their offsets are cumulative sums of their lengths. This is
    several times faster than the tokenizer's own offset tracking, which other tokenizer types require.
    """
    tokenizer = _tokenizer(definition)

    def encode_with_native_offsets(texts: pa.Array) -> Iterator[Encoding]:
        for text in texts.to_pylist():
            encoding = tokenizer.encode(text, add_special_tokens=False)
            yield np.array(encoding.ids, np.int32), *np.array(encoding.offsets).reshape(
                -1, 2
            ).T

    if not is_plain_byte_level(tokenizer):
        return encode_with_native_offsets

    encode = bpe_encoder(definition)
    token_bytes = get_token_bytes(tokenizer)
    char_start_counts = np.array(
        [len(token.translate(None, _CONTINUATION_BYTES)) for token in token_bytes]
    )
    starts_mid_char = np.array(
        [token[0] in _CONTINUATION_BYTES for token in token_bytes]
    )
    char_span_lengths = char_start_counts + starts_mid_char

    def encode_with_cumulative_offsets(texts: pa.Array) -> Iterator[Encoding]:
        for encoded in encode(texts):
            ids = np.frombuffer(encoded, np.int32)
            ends = char_start_counts[ids].cumsum()
            yield ids, ends - char_span_lengths[ids], ends

    return encode_with_cumulative_offsets


def _encode(
    texts: pa.Array, layouts: pa.Array, definition: Broadcast, learn_end: bool
) -> pa.Array:
    """Encode rendered conversations. A layout lists each turn's header length, body length and loss flag, in order."""
    turns = zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in layouts.flatten().flatten()
        )
    )
    encodings = offset_encoder(definition.value)(texts)
    encoded = []
    for (ids, token_starts, token_ends), n_turns in zip(
        encodings, layouts.value_lengths().to_pylist()
    ):
        mask = np.zeros(len(ids), bool)
        spans = []
        char_offset = 0
        for header_length, body_length, is_loss_turn in islice(turns, n_turns):
            start = char_offset + header_length
            end = char_offset + header_length + body_length
            span_start = token_ends.searchsorted(start, "right")
            span_end = token_starts.searchsorted(end, "left")
            mask[span_start : span_end + learn_end] = is_loss_turn
            spans.append((span_start, span_end))
            char_offset = end + len(END) + 1
        encoded.append((ids, mask, spans))
    return pa.array(encoded, pa.struct(_ENCODED_SCHEMA))


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    learn_end: bool = False,
    part_chars: int = 500_000,
) -> DataFrame:
    """Build one example per conversation, with ``text``, ``token_ids``, ``loss_mask`` and ``turn_tokens`` spans.

    ``learn_end`` includes each assistant turn's end token in the loss mask. Conversations longer than ``part_chars``
    characters are split at turn boundaries so separate tasks can encode them. Every row, split or not, has a
    zero-based ``part`` index, ``n_parts`` and a starting ``token_offset``. Each part begins with a control token, so
    concatenating the parts in order is equivalent to encoding the full conversation.

    Rows are sorted by turn (nulls last), then by role and text, and are not deduplicated. A null role or text is
    treated as empty, long texts are not truncated, and rows with a null ``conv_id`` form one conversation. Empty
    input returns no rows, and extra columns are ignored.
    """
    spark = turns_df.sparkSession
    escaped_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("no_turn"),
        "turn",
        concat(lit(START), _escape_control_tokens("role"), lit(SEPARATOR)).alias(
            "head"
        ),
        _escape_control_tokens("text").alias("body"),
        col("role").eqNullSafe(LOSS_ROLE).alias("learned"),
    )

    sort_columns = ["no_turn", "turn", "head", "body"]
    turn_chars = length("head") + length("body")
    oversized_df = materialize(
        escaped_df.groupBy("conversation")
        .agg(F.sum(turn_chars).alias("chars"))
        .where(col("chars") > part_chars)
    )
    unsplit_df = escaped_df.join(oversized_df, "conversation", "left_anti").withColumn(
        "part", lit(0)
    )

    # Assign parts by character offset. Compute the running sum per chunk so no task sorts an entire conversation.
    chunks_df = chunk_by_range(
        escaped_df.join(oversized_df, "conversation", "left_semi"),
        ["conversation"],
        sort_columns,
    )
    chunk_window = Window.partitionBy("conversation").orderBy(CHUNK_COLUMN)
    chunk_offsets_df = (
        chunks_df.groupBy("conversation", CHUNK_COLUMN)
        .agg(F.sum(turn_chars).alias("chars"))
        .withColumn("start", F.sum("chars").over(chunk_window) - col("chars"))
    )
    turn_window = (
        Window.partitionBy("conversation", CHUNK_COLUMN)
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    char_offset = col("start") + F.sum(turn_chars).over(turn_window) - turn_chars
    split_df = chunks_df.join(
        chunk_offsets_df, ["conversation", CHUNK_COLUMN]
    ).withColumn("part", floor(char_offset / part_chars))

    rendered = array_join(
        transform("turns", lambda turn: concat(turn.head, turn.body, lit(END + "\n"))),
        "",
    )
    layout = transform(
        "turns",
        lambda turn: struct(
            length(turn.head).alias("head"),
            length(turn.body).alias("body"),
            turn.learned.alias("learned"),
        ),
    )
    definition = spark.sparkContext.broadcast(
        _build_chat_tokenizer_json(tokenizer_path)
    )
    encode_udf = text_udf(
        spark,
        partial(_encode, definition=definition, learn_end=learn_end),
        from_arrow_schema(_ENCODED_SCHEMA),
    )

    def build_examples(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("conversation", "part")
            .agg(
                sort_array(collect_list(struct(*sort_columns, "learned"))).alias(
                    "turns"
                )
            )
            .select(
                "conversation", "part", rendered.alias("text"), layout.alias("layout")
            )
            .withColumn("encoded", encode_udf("text", "layout"))
            .select("conversation", "part", "text", "encoded.*")
        )

    single_part_df = build_examples(unsplit_df).withColumns(
        {"n_parts": lit(1), "token_offset": lit(0)}
    )
    all_parts_df = single_part_df.unionByName(
        _add_part_offsets(build_examples(split_df))
    )
    return all_parts_df.select(
        "conversation.conv_id",
        "part",
        "n_parts",
        "token_offset",
        "text",
        *_ENCODED_SCHEMA.names,
    )


def _add_part_offsets(parts_df: DataFrame) -> DataFrame:
    """Renumber each conversation's parts consecutively and add ``n_parts`` and ``token_offset``."""
    parts_df = materialize(parts_df.withColumn("n_tokens", size("token_ids")))
    part_window = Window.partitionBy("conversation").orderBy("part")
    offsets_df = parts_df.select(
        "conversation",
        "part",
        (row_number().over(part_window) - 1).cast("long").alias("number"),
        count("*").over(Window.partitionBy("conversation")).alias("n_parts"),
        (F.sum("n_tokens").over(part_window) - col("n_tokens")).alias("token_offset"),
    )
    return (
        parts_df.join(offsets_df, ["conversation", "part"])
        .drop("part", "n_tokens")
        .withColumnRenamed("number", "part")
    )


@lru_cache(maxsize=1)
def token_decoder(definition: str) -> Callable[[list[int]], str]:
    """Build a decoder that preserves control tokens. For byte-level tokenizers, it just concatenates token bytes."""
    tokenizer = _tokenizer(definition)
    if not is_plain_byte_level(tokenizer):
        return partial(tokenizer.decode, skip_special_tokens=False)
    token_bytes = get_token_bytes(tokenizer)
    return lambda ids: b"".join([token_bytes[token_id] for token_id in ids]).decode(
        errors="replace"
    )


def _decode_examples(
    texts: pa.Array,
    ids: pa.Array,
    masks: pa.Array,
    divided: pa.Array,
    definition: Broadcast,
) -> pa.Array:
    """Decode each example's turns and the text selected by its loss mask. ``texts`` only limits the batch size.

    Unsplit conversations are hashed immediately. Parts of split ones return raw bytes, to be hashed in order later.
    """
    decode = token_decoder(definition.value)
    decoded = []
    for row_ids, row_mask, is_split in zip(ids, masks, divided.to_pylist()):
        tokens, mask = row_ids.values.to_numpy().tolist(), row_mask.values.to_numpy(
            zero_copy_only=False
        )
        text = decode(tokens)
        turns = [
            f"{unescape(role)}\n{unescape(body)}\n"
            for role, body in _TURN_PATTERN.findall(text)
        ]
        loss_spans = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        loss_text = "".join(
            unescape(decode(tokens[start:stop]).removesuffix(END))
            for start, stop in loss_spans
        )
        turns_bytes = "".join(turns).encode()
        loss_bytes = loss_text.encode()
        if not is_split:
            turns_bytes = sha256(turns_bytes).digest()
            loss_bytes = sha256(loss_bytes).digest()
        decoded.append(
            (
                turns_bytes,
                loss_bytes,
                len(turns),
                len(loss_text),
                len(text),
                len(tokens),
            )
        )
    return pa.array(decoded, pa.struct(_DECODED_SCHEMA))


def _hash_conversation_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce sorted, decoded parts to one row of digests per conversation, streaming one batch at a time."""
    parts = (row for batch in batches for row in zip(*batch.to_pydict().values()))

    def iter_digests() -> Iterator[tuple]:
        for (conv_id, is_split), conv_parts in groupby(parts, itemgetter(0, 1)):
            if not is_split:
                yield from ((conv_id, *part[2:]) for part in conv_parts)
                continue
            turns_hash = sha256()
            loss_hash = sha256()
            totals = [0] * len(_COUNT_COLUMNS)
            for _, _, turns_bytes, loss_bytes, *counts in conv_parts:
                turns_hash.update(turns_bytes)
                loss_hash.update(loss_bytes)
                totals = list(map(add, totals, counts))
            yield conv_id, turns_hash.digest(), loss_hash.digest(), *totals

    for rows in batched(iter_digests(), 4096):
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_DIGEST_SCHEMA))
        )


def audit_examples(examples_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode formatted examples and hash each conversation's turns and the text selected by its loss mask.

    Only the token ids and mask are decoded, so matching digests from the source rows confirm a lossless round trip.
    ``turns_sha256`` covers each turn's role and text, each followed by a newline. Decoding happens map-side. Only
    digests are shuffled, except for split conversations, whose text is shuffled because SHA-256 must read it in order.
    """
    examples_df = examples_df.withColumn("divided", col("n_parts") > 1)
    spark = examples_df.sparkSession
    definition = spark.sparkContext.broadcast(
        _build_chat_tokenizer_json(tokenizer_path)
    )
    decode_udf = text_udf(
        spark,
        partial(_decode_examples, definition=definition),
        from_arrow_schema(_DECODED_SCHEMA),
    )
    return (
        examples_df.withColumn(
            "decoded", decode_udf("text", "token_ids", "loss_mask", "divided")
        )
        .select(col("conv_id").cast("long"), "divided", "decoded.*", "part")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part")
        .mapInArrow(_hash_conversation_parts, from_arrow_schema(_DIGEST_SCHEMA))
        .select(
            "conv_id",
            "n_turns",
            lower(F.hex("said")).alias("turns_sha256"),
            "loss_chars",
            lower(F.hex("learned")).alias("loss_sha256"),
            "formatted_chars",
            "n_tokens",
        )
    )


def write_examples(
    spark: SparkSession, data_dir: str, output: str, tokenizer_dir: str | None = None
) -> None:
    """Write all conversations as training examples, including assistant end-of-turn tokens in the loss mask."""
    turns_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    format_conversations(turns_df, tokenizer_path, learn_end=True).write.parquet(output)
