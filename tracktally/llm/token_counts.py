"""Token counting with a persistent cache, so each text is encoded only once per tokenizer.

The cache is a Parquet table of (`digest`, `n_tokens`) under `tokenizer=<version digest>`. Lookups
join only the digests. Cache misses are deduplicated, encoded and appended.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracktally.llm.frames import column, text_of
from tracktally.settings import max_broadcast_rows
from tracktally.storage.folders import Folder
from tracktally.storage.scratch import materialize

MAX_TOKENIZER_BYTES = 64 << 20

_LIBRARY_BY_EXTENSION = {".model": "sentencepiece", ".json": "tokenizers"}
_CACHE_SCHEMA = "digest binary, n_tokens long"


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, serialized with the job so executors need no local copy."""

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Load a `.model` or `.json` file from `folder`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(os.environ["TOKENIZER_DIR"] if folder is None else folder, name)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"{name} must end in one of {sorted(_LIBRARY_BY_EXTENSION)}"
            )
        if path.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{name} is larger than {MAX_TOKENIZER_BYTES} bytes")
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """Return a digest of the file content and the tokenizer library's name and version."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function with no added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return the ID, `n_bytes` and `n_tokens` of each row, and update the cache in `cache_dir`.

    Text is normalised before hashing and encoding. The default does not affect tokenization:
    null is treated as an empty string with no tokens. Use `normalise` to add custom steps.

    Long texts are not truncated, duplicate rows are preserved, empty input gives empty output,
    and other columns are ignored. The cache supports one writer at a time; leftover or duplicate
    entries from an interrupted run are harmless.
    """
    spark = docs.sparkSession
    content = normalise(text_of(text_col)) if normalise else text_of(text_col)
    texts = docs.select(
        column(id_col).alias("id"), F.coalesce(content, F.lit("")).alias("text")
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    doc_keys = materialize(
        texts.select("id", "digest", F.octet_length("text").alias("n_bytes"))
    )

    cache_folder = Folder(spark, cache_dir) / f"tokenizer={tokenizer.version_digest()}"
    digests = doc_keys.select("digest").distinct()
    if (
        cache_misses := _find_cache_misses(
            texts.select("digest", "text"), digests, cache_folder
        )
    ) is not None:
        cache_misses = cache_misses.select(
            "digest", _make_token_counter(tokenizer)("text").alias("n_tokens")
        )
        cache_misses.write.mode("append").parquet(cache_folder.path)

    counts = (
        _entries(cache_folder)
        .join(digests, "digest", "semi")
        .dropDuplicates(["digest"])
    )
    # Both join inputs are plain scans, so AQE can split partitions skewed by duplicate texts.
    doc_counts = doc_keys.join(materialize(counts), "digest", "left")
    return doc_counts.select(
        F.col("id").alias(id_col), F.col("n_bytes").cast("long"), "n_tokens"
    )


def _entries(cache_folder: Folder) -> DataFrame:
    return cache_folder.spark.read.schema(_CACHE_SCHEMA).parquet(cache_folder.path)


def _find_cache_misses(
    texts: DataFrame, digests: DataFrame, cache_folder: Folder
) -> DataFrame | None:
    """Return one text per uncached digest, or None if an existing cache covers every digest.

    Texts are deduplicated map-side before the shuffle.
    """
    if not cache_folder.exists():
        return texts.dropDuplicates(["digest"])
    missing_digests = materialize(
        digests.join(_entries(cache_folder), "digest", "anti")
    )
    n_missing = missing_digests.count()
    if n_missing > max_broadcast_rows(cache_folder.spark):
        return texts.dropDuplicates(["digest"]).join(missing_digests, "digest", "semi")
    uncached_texts = texts.join(F.broadcast(missing_digests), "digest", "semi")
    return uncached_texts.dropDuplicates(["digest"]) if n_missing else None


def _make_token_counter(tokenizer: TokenizerFile) -> Callable[[str], Column]:
    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = tokenizer.counter()
        for texts in batches:
            yield pa.array((counter(text.as_py()) for text in texts), pa.int64())

    return n_tokens
