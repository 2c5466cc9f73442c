"""Vectorized tokenization and shingling of full texts on executors, in size-bounded slices."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from groundtime.runtime.workers import ship_package

WHITESPACE = b" \t\n\v\f\r"

# Intermediate arrays are about 20x the size of the input text, so Arrow batches are processed in slices.
_SLICE_BYTES = 1 << 20
# 2^64 divided by the golden ratio: an odd multiplier that makes a shingle's hash depend on word order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``slice_bytes`` of text each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a text column and any extra columns.

    Null texts are passed to ``func`` as empty strings, and invalid UTF-8 bytes as replacement characters.
    The UDF is marked non-deterministic only so that a filter on its result does not evaluate it twice.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0)):
                yield func(*batch[row_slice].flatten())

    ship_package(spark)
    udf = arrow_udf(apply_to_slices, return_type).asNondeterministic()
    return lambda text, *extra_cols: udf(
        struct(make_valid_utf8(coalesce(text, lit(""))), *extra_cols)
    )


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous byte array, along with their start offsets and the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts:
    """A batch of texts as one flat array of words. A word is a maximal sequence of bytes not in ``separators``.

    For each word, ``ids`` holds its index in ``vocabulary``, ``owner`` the index of its text, and ``remaining``
    the number of words from it to the end of that text. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        data, offsets = get_utf8_buffer(texts)
        is_word_byte = np.isin(np.arange(256), list(separators), invert=True).take(data)
        follows_boundary = np.concatenate([[True], ~is_word_byte])
        follows_boundary[offsets] = True
        is_word_start = is_word_byte & follows_boundary[:-1]
        word_bytes = data[is_word_byte]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
        )
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
        )

        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(np.flatnonzero(is_word_start), offsets)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(self.ids)
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        vocab_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_words), np.uint64, len(vocab_words)
        )[self.ids]

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word shingle starting at each word, truncated at its text's end."""
        hashes = self._hashes.copy()
        for offset in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes[:-offset] += self._hashes[offset:] * (
                self.remaining[:-offset] > offset
            )
        return hashes

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean ``values`` for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.bounds]
        )

    @staticmethod
    def covered(start_mask: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by any ``width``-word window that starts where ``start_mask`` is true."""
        is_covered = start_mask.copy()
        for offset in range(1, width):
            is_covered[offset:] |= start_mask[:-offset]
        return is_covered
