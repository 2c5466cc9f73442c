"""Align two tokenizations of the same texts for cross-tokenizer model distillation.

A is a byte-level BPE tokenizer and B is a SentencePiece BPE model. An A token and a B token that end at the same byte
offset form a *link*. Each link ends a *group*: a minimal pair of A and B token spans that decode to the same bytes.

Tasks process batches of documents as Arrow arrays. Token lists are flattened alongside their parent indices, a
per-document cumulative sum gives each token's end offset, and a hash join on document and offset finds the links.
Each task also computes partial counts of its id pairs, which Spark then merges.

The two tokenizations are larger than the source text, so they are packed as binary: ids as little-endian unsigned
integers of ``id_bytes`` bytes (two when both vocabularies fit), and group-end flags as one byte per token.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    shiftright,
    struct,
    try_validate_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from groundtime.llm.texts import iter_text_slices, get_utf8_buffer
from groundtime.llm.tokens import (
    ID_BYTES,
    bpe_encoder,
    load_byte_level_definition,
    get_token_bytes,
    make_word_encoder,
)
from groundtime.runtime.scratch import new_scratch_path
from groundtime.runtime.workers import ship_package

ALIGNMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "id_bytes": pa.int32(),
        **dict.fromkeys(["a_ids", "b_ids", "a_ends", "b_ends"], pa.binary()),
    }
)

# Keep row groups small, since Spark holds a row group's values in memory while reading it.
_ROW_GROUP_BYTES = 2 << 20
# Each worker loads two tokenizers, so halve the default slice size and word cache size.
_SLICE_BYTES, _CACHED_WORDS = 1 << 19, 200_000
_PAIR_COUNTS_SCHEMA = pa.schema({"pair": pa.int64(), "count": pa.int64()})
_TOTAL_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class _TokenizerAdapter(NamedTuple):
    """Common tokenizer interface: an encoder for space-prefixed texts and an id-to-bytes lookup table."""

    encode: Callable[[pa.Array], list[bytes]]
    spellings: pa.Array


def _build_sentencepiece_adapter(model: bytes) -> _TokenizerAdapter:
    processor = SentencePieceProcessor(model_proto=model)
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        )
    ]
    # A merge cannot span two bytes that are never adjacent in any piece, unless they belong to the same character.
    can_merge = np.zeros((256, 256), bool)
    for piece_bytes in token_bytes:
        can_merge[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True

    # The model prepends a space to every input, so prefix each word with a newline, which never merges.
    prefix_ids = processor.encode("\n")
    if (
        can_merge[ord("\n")].any()
        or b"".join(token_bytes[token_id] for token_id in prefix_ids) != b" \n"
    ):
        raise ValueError(
            "The SentencePiece model must add a space, and keep line feeds as tokens of their own."
        )

    def encode_word(word: str) -> list[int]:
        return processor.encode("\n" + word)[len(prefix_ids) :]

    def find_safe_splits(data: np.ndarray) -> np.ndarray:
        return ~can_merge[np.roll(data, 1), data] & ((data & 0xC0) != 0x80)

    return _TokenizerAdapter(
        make_word_encoder(encode_word, find_safe_splits, _CACHED_WORDS),
        pa.array(token_bytes, pa.binary()),
    )


@lru_cache(maxsize=1)
def _build_tokenizer_adapters(
    definition: str, model: bytes
) -> tuple[_TokenizerAdapter, _TokenizerAdapter]:
    token_bytes = pa.array(get_token_bytes(Tokenizer.from_str(definition)), pa.binary())
    return _TokenizerAdapter(
        bpe_encoder(definition, _CACHED_WORDS), token_bytes
    ), _build_sentencepiece_adapter(model)


def _split_by_sizes(
    values: pa.Array | np.ndarray, sizes: pa.Array | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), values
    )


def unpack(packed: pa.Array, width: int = ID_BYTES) -> pa.ListArray:
    """Return a zero-copy view of packed binary values as lists of ``width``-byte unsigned integers."""
    data, offsets = get_utf8_buffer(packed)
    return _split_by_sizes(data.view(f"<u{width}"), np.diff(offsets) // width)


def _pack(values: np.ndarray, like: pa.ListArray, width: int) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(like.offsets.to_numpy() * width),
        pa.py_buffer(values.astype(f"<u{width}")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(like), buffers)


def _pack_pair_key(high: pa.Array, low: pa.Array) -> pa.Array:
    """Pack two integers below 2^32 into a single 64-bit key."""
    return pc.bit_wise_or(
        pc.shift_left(high.cast(pa.int64()), 32), low.cast(pa.int64())
    )


def _token_end_offsets(
    ids: pa.ListArray, side: _TokenizerAdapter, name: str
) -> pa.Table:
    """Return each token's flattened index, keyed by its document and its end byte offset within that document."""
    doc_indices = pc.list_parent_indices(ids)
    cumulative_bytes = pc.cumulative_sum(
        pc.binary_length(side.spellings).cast(pa.int64()).take(pc.list_flatten(ids))
    )
    doc_offsets = pa.concat_arrays([pa.array([0]), cumulative_bytes]).take(ids.offsets)
    end_offsets = pc.subtract(cumulative_bytes, doc_offsets.take(doc_indices))
    return pa.table(
        {
            "end": _pack_pair_key(doc_indices, end_offsets),
            name: np.arange(len(end_offsets)),
        }
    )


def _align(
    texts: pa.Array, adapters: tuple[_TokenizerAdapter, _TokenizerAdapter]
) -> list[pa.Array]:
    prefixed_texts = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
    encoded = [
        pa.array(adapter.encode(prefixed_texts), pa.binary()) for adapter in adapters
    ]
    is_alignable = pc.not_equal(texts, "")
    for adapter, ids in zip(adapters, map(unpack, encoded)):
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, adapter.spellings.take(ids.values)),
            b"",
        )
        is_alignable = pc.and_(
            is_alignable, pc.equal(decoded, prefixed_texts.cast(pa.binary()))
        )
    tokens = [unpack(pc.if_else(is_alignable, ids, b"")) for ids in encoded]

    a_ends, b_ends = map(_token_end_offsets, tokens, adapters, "ab")
    links = a_ends.join(b_ends, "end", join_type="inner", use_threads=False)
    width = (
        2 if max(len(adapter.spellings) for adapter in adapters) <= 2**16 else ID_BYTES
    )
    columns = [_pack(ids.values.to_numpy(), ids, width) for ids in tokens]
    columns += [
        _pack(np.bincount(links[name], minlength=len(ids.values)), ids, 1)
        for name, ids in zip("ab", tokens)
    ]
    return [pa.array(np.full(len(texts), width, np.int32)), *columns]


def _write_alignment(aligned_df: DataFrame, path: str) -> None:
    """Write the alignment as Parquet with zstd, whose entropy coding exploits the skewed id distribution."""
    aligned_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )


def align_tokens(
    docs_df: DataFrame, byte_level_path: str, sentencepiece_path: str
) -> DataFrame:
    """Return ``doc_id``, ``a_ids`` and ``b_ids``, with ``a_ends`` and ``b_ends`` set to 1 at each group's last token.

    Both tokenizers encode the text with a leading space. No special tokens are added, and special token strings are
    treated as plain text. The result is materialized once, without a shuffle, because callers read it repeatedly.

    A text produces no tokens or groups if it is null, empty or invalid UTF-8, or if it does not round-trip through
    both tokenizers (for example, B does not preserve U+2581). Long texts are not truncated. Each input row produces
    one output row, even with a null or duplicate id. Empty input returns no rows, and extra columns are ignored.
    """
    spark = docs_df.sparkSession
    plain_definition = json.dumps(
        json.loads(load_byte_level_definition(byte_level_path)) | {"added_tokens": []}
    )
    tokenizers = spark.sparkContext.broadcast(
        (plain_definition, Path(sentencepiece_path).read_bytes())
    )
    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        coalesce(try_validate_utf8("text"), lit("")).alias("text"),
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, "text"):
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    *_align(
                        batch["text"], _build_tokenizer_adapters(*tokenizers.value)
                    ),
                ],
                schema=ALIGNMENT_SCHEMA,
            )

    ship_package(spark)
    aligned_df = texts_df.mapInArrow(align_batches, from_arrow_schema(ALIGNMENT_SCHEMA))
    path = new_scratch_path(spark)
    _write_alignment(aligned_df, path)
    return spark.read.schema(aligned_df.schema).parquet(path)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], largest_column: str = "a_ids"
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch[largest_column], _SLICE_BYTES)
    )


def _unpack_tokens(batch: pa.RecordBatch) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
    """Yield the per-document token ids and the flattened index of each group's last token, for A and then B."""
    for side in "ab":
        ids = unpack(batch[f"{side}_ids"], batch["id_bytes"][0].as_py())
        end_flags = unpack(batch[f"{side}_ends"], 1)
        yield ids, np.flatnonzero(pc.list_flatten(end_flags))


def _links(batch: pa.RecordBatch) -> pa.Table:
    """Return the ``document`` index and packed id ``pair`` of each link, taken from the last tokens of each group."""
    (a_ids, a_group_ends), (b_ids, b_group_ends) = _unpack_tokens(batch)
    pair_keys = _pack_pair_key(
        pc.list_flatten(a_ids).take(a_group_ends),
        pc.list_flatten(b_ids).take(b_group_ends),
    )
    return pa.table(
        {
            "document": pc.list_parent_indices(a_ids).take(a_group_ends),
            "pair": pair_keys,
        }
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = _PAIR_COUNTS_SCHEMA.empty_table()
    for batch in _slice_batches(batches):
        batch_counts = (
            _links(batch)
            .group_by("pair", use_threads=False)
            .aggregate([([], "count_all")])
        )
        combined = pa.concat_tables(
            [counts, batch_counts.rename_columns({"count_all": "count"})]
        )
        summed = combined.group_by("pair", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = summed.rename_columns({"count_sum": "count"})
    yield from counts.to_batches()


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count links per ``a_id`` and ``b_id``, flagging each B id's most frequent pair as ``is_best``, including ties.

    Linked tokens end at the same offset, so one token's bytes are a suffix of the other's. The number of pairs is
    therefore bounded by the total bytes in both vocabularies (a few hundred thousand), regardless of corpus size.
    """
    partial_counts_df = aligned_df.select(ALIGNMENT_SCHEMA.names).mapInArrow(
        _count_pairs, from_arrow_schema(_PAIR_COUNTS_SCHEMA)
    )
    id_columns = shiftright("pair", 32).alias("a_id"), col("pair").bitwiseAND(
        2**32 - 1
    ).alias("b_id")
    counts_df = partial_counts_df.groupBy(*id_columns).agg(
        F.sum("count").alias("count")
    )
    return counts_df.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def build_vocabulary_map(link_counts_df: DataFrame) -> DataFrame:
    """Map each linked ``b_id`` to its most frequent ``a_id``, with its total ``links`` and that pair's ``share``.

    The mapping can be used to transfer embeddings or logits between vocabularies. Ties go to the smaller id.
    """
    best_a_id = max_by("a_id", struct("count", -col("a_id"))).alias("a_id")
    total_links = F.sum("count")
    return link_counts_df.groupBy("b_id").agg(
        best_a_id,
        total_links.alias("links"),
        (F.max("count") / total_links).alias("share"),
    )


def _explode_group_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        columns = {}
        for side, (ids, group_ends) in zip("ab", _unpack_tokens(batch)):
            sizes = np.diff(group_ends, prepend=-1)
            doc_indices = pc.list_parent_indices(ids).to_numpy()[group_ends]
            columns[f"{side}_start"] = (
                group_ends + 1 - sizes - ids.offsets.to_numpy()[doc_indices]
            )
            columns[f"{side}_ids"] = _split_by_sizes(
                pc.list_flatten(ids).cast(pa.int64()), sizes
            )
        group_indices = np.arange(len(doc_indices)) - np.searchsorted(
            doc_indices, doc_indices
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "group": group_indices,
                **columns,
            }
        )


def explode_groups(aligned_df: DataFrame) -> DataFrame:
    """Explode ``align_tokens`` output into one row per ``group``, with each side's ids and starting token index.

    Groups are numbered from 0 within each document. Documents without tokens produce no rows. No shuffle is needed.
    """
    schema = "doc_id long, group long, a_start long, a_ids array<long>, b_start long, b_ids array<long>"
    return aligned_df.select(ALIGNMENT_SCHEMA.names).mapInArrow(
        _explode_group_batches, schema
    )


def format_groups(batch: pa.RecordBatch) -> pa.Array:
    """Format each document's groups as a string of decimal ids in the form ``a1,a2|b1;a3|b2,b3``."""
    formatted_sides = []
    for ids, group_ends in _unpack_tokens(batch):
        flat_ids = pc.list_flatten(ids).dictionary_encode()
        id_strings = flat_ids.dictionary.cast(pa.string()).take(flat_ids.indices)
        formatted_sides.append(
            pc.binary_join(
                _split_by_sizes(id_strings, np.diff(group_ends, prepend=-1)), ","
            )
        )
    n_groups = np.diff(np.searchsorted(group_ends, ids.offsets))
    return pc.binary_join(
        _split_by_sizes(pc.binary_join_element_wise(*formatted_sides, "|"), n_groups),
        ";",
    )


def _summarise(
    batches: Iterator[pa.RecordBatch], counts: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        links_with_counts = _links(batch).join(
            counts.value, "pair", join_type="left outer", use_threads=False
        )
        aggregations = [([], "count_all"), ("is_best", "sum"), ("count", "sum")]
        doc_stats = links_with_counts.group_by("document", use_threads=False).aggregate(
            aggregations
        )
        totals = np.zeros((len(_TOTAL_COLUMNS), len(batch)), np.int64)
        totals[:2] = [
            pc.binary_length(batch[name]).to_numpy() for name in ("a_ends", "b_ends")
        ]
        for total, name in zip(
            totals[2:], ("count_all", "count_all", "is_best_sum", "count_sum")
        ):
            total[doc_stats["document"].to_numpy()] = (
                doc_stats[name].fill_null(0).to_numpy()
            )
        formatted_groups = format_groups(batch).cast(pa.binary()).to_pylist()
        digests = pa.array(
            [
                sha256(groups).hexdigest() if groups else ""
                for groups in formatted_groups
            ],
            pa.string(),
        )
        yield pa.record_batch(
            [batch["doc_id"], *totals, digests],
            ["doc_id", *_TOTAL_COLUMNS, "groups_sha256"],
        )


def summarise_alignment(aligned_df: DataFrame, link_counts_df: DataFrame) -> DataFrame:
    """Return per-document token, group and link counts, link frequency metrics, and a hash of ``format_groups``.

    ``n_best`` counts the links that are the most frequent pair for their B id, and ``count_sum`` sums the pair counts
    of all links. Pairs missing from ``link_counts_df`` count as 0. The counts are broadcast because their size is
    bounded (see ``count_links``). Documents without tokens get zero counts and an empty digest.
    """
    counts_table = link_counts_df.toArrow()
    counts_by_pair = counts_table.select(["count", "is_best"]).append_column(
        "pair", _pack_pair_key(counts_table["a_id"], counts_table["b_id"])
    )
    counts = aligned_df.sparkSession.sparkContext.broadcast(
        counts_by_pair.combine_chunks()
    )
    schema = f"doc_id long, {', '.join(f'{name} long' for name in _TOTAL_COLUMNS)}, groups_sha256 string"
    return aligned_df.select(ALIGNMENT_SCHEMA.names).mapInArrow(
        partial(_summarise, counts=counts), schema
    )


def _load_aligned_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None
) -> DataFrame:
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (
        os.path.join(base_dir, name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), *paths)


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarise each document's byte-level and SentencePiece token alignment against corpus-wide link counts."""
    aligned_df = _load_aligned_documents(spark, data_dir, tokenizer_dir)
    return summarise_alignment(aligned_df, count_links(aligned_df))


def write_alignment(
    spark: SparkSession, data_dir: str, output: str, tokenizer_dir: str | None = None
) -> None:
    """Write the aligned tokens to ``groups``, the link counts to ``links``, and the id mapping to ``vocabulary``."""
    aligned_df = _load_aligned_documents(spark, data_dir, tokenizer_dir)
    _write_alignment(aligned_df, f"{output}/groups")
    count_links(aligned_df).write.parquet(f"{output}/links")
    build_vocabulary_map(spark.read.parquet(f"{output}/links")).write.parquet(
        f"{output}/vocabulary"
    )
