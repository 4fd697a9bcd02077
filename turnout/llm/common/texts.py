"""Utilities for size-bounded text chunking and vectorized word tokenization and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from turnout.llm.common.arrays import lengths_to_bounds, get_run_bounds, mix64

# Use the same seed as Spark's xxhash64 so that SQL and Python hashes match.
HASH_SEED = 42
# Replace nulls with empty strings and invalid UTF-8 with the replacement character.
SAFE_TEXT = "make_valid_utf8(coalesce(text, ''))"
# Minimum size counted per text, which also caps the number of rows in a chunk.
_MIN_TEXT_BYTES = 1024
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHORT_WORD_BYTES = 16
# Sized so that a batch of hashes fits in the CPU cache.
_WORDS_PER_BATCH = 16_384
# Masks, indexed by word length, that select a short word's bytes from two consecutive uint64 values.
_TAIL_MASKS, _HEAD_MASKS = np.array(
    [divmod(256**n - 1, 2**64) for n in range(_SHORT_WORD_BYTES + 1)], np.uint64
).T


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit.

    Each batch is copied several times off-heap, and Spark's default limit is eight times as large.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, "8m"))


def select_safe_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null, valid UTF-8 ``text``, and limit the session's Arrow batch size."""
    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.selectExpr("bigint(doc_id) AS doc_id", f"{SAFE_TEXT} AS text")


def select_texts_with_id(docs_df: DataFrame) -> DataFrame:
    """Apply ``select_safe_texts`` to rows with a non-null ``doc_id``."""
    return select_safe_texts(docs_df.filter("doc_id IS NOT NULL"))


def get_chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Return slices for consecutive chunks, each exceeding ``chunk_bytes`` by less than one text."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_TEXT_BYTES)
    return [
        slice(*bounds)
        for bounds in pairwise(
            get_run_bounds(lengths_to_bounds(sizes)[:-1] // chunk_bytes).tolist()
        )
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of whole rows based on the size of their ``text`` column."""
    for batch in batches:
        for chunk_slice in get_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]
    # Workers are reused, so Arrow's allocator would otherwise retain this task's peak memory during the next task.
    pa.default_memory_pool().release_unused()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte view of the texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a byte buffer and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        data_type
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the offsets that delimit each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    is_empty = pc.binary_length(words).to_numpy() == 0
    if not is_empty.any():
        return words, bounds
    return words.filter(~is_empty), bounds - np.searchsorted(
        np.flatnonzero(is_empty), bounds
    )


def hash_bytes(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    data, bounds = to_byte_buffer(words)
    return _hash_spans(data, bounds[:-1], np.diff(bounds))


def split_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words`` followed by ``hash_words``, but without copying the words."""
    data, bounds = to_byte_buffer(texts)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    last_indices = np.flatnonzero(in_word > continues_word[1:])
    return _hash_spans(data, starts, last_indices + 1 - starts), np.searchsorted(
        starts, bounds
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans. Short spans are read as two uint64 values to avoid a function call per span."""
    padded = np.append(data, np.zeros(_SHORT_WORD_BYTES, np.uint8))
    u64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
        length = lengths[batch].clip(max=_SHORT_WORD_BYTES)
        head = u64_view[starts[batch]] & _HEAD_MASKS[length]
        tail = u64_view[starts[batch] + 8] & _TAIL_MASKS[length]
        hashes[batch] = mix64(mix64(head) + tail) + length.view(np.uint64)
    long_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    spans = map(
        slice,
        starts[long_indices].tolist(),
        (starts[long_indices] + lengths[long_indices]).tolist(),
    )
    hashes[long_indices] = hash_bytes(map(data.tobytes().__getitem__, spans))
    return hashes
