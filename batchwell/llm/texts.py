"""Vectorized tokenization of text batches that avoids allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, translate

NON_ASCII = bytes(range(0x80, 0x100))
# Bytes of text a task processes at a time. The intermediate arrays use about 20 times as much memory.
TEXT_BATCH_BYTES = 5 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def text_or_empty(column_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB instead of 64 MB, unless the session already sets a limit.

    Both the JVM and the Python worker hold several copies of each batch off-heap, where executor memory is limited.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def select_key_and_text(docs: DataFrame, key: str, key_type: str) -> DataFrame:
    """Select ``key`` and ``text`` for a Python UDF, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col(key).cast(key_type).alias(key),
        make_valid_utf8(text_or_empty("text")).alias("text"),
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(size)`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes each, without splitting any text."""
    for text_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit
    ):
        # Arrow and NumPy use separate memory pools, so neither can reuse what the other retained from the last slice.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        yield text_slice


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def byte_mask(data: bytes, alphabet: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``alphabet``."""
    return np.frombuffer(
        data.translate(bytes(byte in alphabet for byte in range(256))), bool
    )


def dictionary_encode_words(
    data: bytes, word_offsets: np.ndarray, text_offsets: np.ndarray
) -> TokenizedBatch:
    """Dictionary-encode the words stored contiguously in ``data``."""
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    return TokenizedBatch(
        words.dictionary.cast(pa.string()), words.indices.to_numpy(), text_offsets
    )


def split_words(texts: pa.Array, alphabet: bytes) -> TokenizedBatch:
    """Tokenize ASCII-lowercased texts into maximal runs of ``alphabet`` bytes. Null text has no words."""
    data, text_offsets = to_utf8_buffer(texts)
    data = data.lower()
    is_word_byte = byte_mask(data, alphabet)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    word_starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    word_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    word_bytes = data.translate(
        None, bytes(byte for byte in range(256) if byte not in alphabet)
    )
    return dictionary_encode_words(
        word_bytes,
        sizes_to_offsets(word_ends - word_starts + 1),
        np.searchsorted(word_starts, text_offsets),
    )
