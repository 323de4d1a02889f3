"""Tokenization, n-gram hashing and a UDF helper that passes text to Python as UTF-8 bytes in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from headroom.llm.rows import text_bytes

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def apply_text_udf(
    func: Callable[[bytes], object], return_type: str, column: str = "text"
) -> Column:
    """Apply `func` to each row's full text in an Arrow UDF. `return_type` is a Spark DDL type string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def for_each_text(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in every filter on its result.
    return for_each_text.asNondeterministic()(text_bytes(column))


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of letters, digits and non-ASCII characters, lowercasing ASCII letters."""
    return text.translate(_NORMALIZATION_TABLE).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, n: int, step: int = 1) -> np.ndarray:
    """Return a 64-bit hash per n-gram of values spaced `step` apart, or an empty array if the input is too short."""
    count = max(0, len(hashes) - (n - 1) * step)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(0, n * step, step):
        ngram_hashes += hashes[offset : offset + count]
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, up to and including `len(data)`."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. The hash-based `np.unique` is several times slower on random 64-bit values."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]
