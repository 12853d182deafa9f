"""Executor-side helpers for splitting and hashing Arrow text batches in bounded-size chunks."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are many times larger than the input text, so process batches in chunks.
CHUNK_BYTES = 1 << 20
# Each batch is held both off-heap in the JVM and in Python. Spark's default limit is 64 MB.
BATCH_BYTES = 1 << 22

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `BATCH_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `CHUNK_BYTES`, without splitting any individual text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield texts.slice(start, end - start)


def map_texts(
    func: Callable[[pa.Array], list], texts: Column, return_type: str
) -> Column:
    """Apply `func` to each chunk in an Arrow UDF. It must return one `return_type` per text."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(batch: pa.Array) -> pa.Array:
        results = [pa.array(func(chunk), arrow_type) for chunk in iter_chunks(batch)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return apply(texts)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and per-text offsets.

    The words of text `i` are `words[offsets[i] : offsets[i + 1]]`.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = np.concatenate([[0], np.cumsum(is_word)])[word_lists.offsets.to_numpy()]
    return words.filter(is_word), offsets


def word_shapes(words: pa.Array) -> pa.Array:
    """Map uppercase letters to `A`, digits to `9`, and lowercase and non-ASCII bytes to `a`."""
    validity, offsets, data = words.buffers()
    shape_data = pa.py_buffer(
        b"" if data is None else data.to_pybytes().translate(_WORD_SHAPE_TABLE)
    )
    buffers = [validity, offsets, shape_data]
    return pa.Array.from_buffers(words.type, len(words), buffers, offset=words.offset)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, computed once per distinct word."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    distinct_hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(distinct_hashes, np.uint64)[encoded.indices.to_numpy()]


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit hashes, using the SplitMix64 constants."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
