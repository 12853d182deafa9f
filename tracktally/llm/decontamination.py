"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

Texts are tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with
A-Z lower-cased. The automaton contains every word n-gram of every benchmark item. Each document
is scanned once, without a shuffle, and matches are mapped back to offsets in the original text.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracktally.llm.frames import column, text_of, with_struct_fields
from tracktally.llm.texts import map_texts
from tracktally.storage.scratch import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text per automaton. A Python worker needs about 500 times this much memory.
AUTOMATON_BYTES = 1 << 20

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_HITS_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "spans array<struct<start: long, end: long, first_word: long, end_word: long>>"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans` to every row of `docs_df`.

    `item_texts` names the benchmark's text columns, such as question and answer. N-grams are
    `window` words long; a shorter text is a single n-gram. A word is a hit if it is part of any
    matched n-gram. `item_ids` holds the matching items' ids as sorted strings. `spans` holds the
    runs of matched words, as code point offsets (`start`, `end`) and word indices into the
    original text; ends are exclusive. A benchmark larger than `automaton_bytes` is sharded
    across automata, which takes one scan each and gives the same result.

    Null and empty texts in either input have no words, and long texts are scanned in full.
    Duplicate documents are kept, while benchmark items are deduplicated. An item with a null id
    still matches but is omitted from `item_ids`. Output columns replace same-named input columns.
    """
    scanned_df = _scan(
        docs_df, benchmark, text, item_id, item_texts, window, automaton_bytes
    )
    hits = F.col("hits")
    n_hit = F.aggregate(
        hits.spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    result_cols = {
        "n_words": hits.n_words,
        "n_hit": n_hit,
        "item_ids": hits.item_ids,
        "spans": hits.spans,
    }
    input_cols = [
        F.col("doc")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in result_cols
    ]
    return scanned_df.select(
        *input_cols, *(value.alias(name) for name, value in result_cols.items())
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Return the rows of `docs_df`, unchanged, for which `find_contamination` finds no match."""
    nested_df = docs_df.select(
        F.struct("*").alias("original"), column(text).alias("text")
    )
    return (
        find_contamination(nested_df, benchmark, **options)
        .filter("n_hit = 0")
        .select("original.*")
    )


def _scan(
    docs_df: DataFrame,
    benchmark: DataFrame,
    text: str,
    item_id: str,
    item_texts: Sequence[str],
    window: int,
    automaton_bytes: int,
) -> DataFrame:
    items_df = benchmark.select(
        column(item_id).cast("string").alias("item_id"),
        F.explode(F.array(*map(text_of, item_texts))).alias("text"),
    ).distinct()
    n_bytes = items_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_automata = math.ceil(n_bytes / automaton_bytes)

    scanned_df = docs_df.select(F.struct("*").alias("doc"))
    for shard in range(n_automata):
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_automata)) == shard
        )
        automaton_bc = docs_df.sparkSession.sparkContext.broadcast(
            _build_automaton(shard_df.collect(), window)
        )
        scanned_df = materialize(scanned_df) if shard else scanned_df
        scanned_df = scanned_df.withColumn("text", F.col("doc")[text])
        scanned_df = with_struct_fields(
            scanned_df, F.struct(_find_hits(automaton_bc).alias("found"))
        )
        hits = _merge_hits(F.col("hits"), F.col("found")) if shard else F.col("found")
        scanned_df = scanned_df.select("doc", hits.alias("hits"))
    return scanned_df


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _join_with_padding(words: Sequence[bytes]) -> str:
    # Pad with spaces so patterns match whole words only. Latin-1 maps each byte to one character.
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _build_automaton(
    items: Iterable[tuple[str | None, str]], window: int
) -> ahocorasick.Automaton:
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = _words(text.encode())
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            ids_by_ngram[_join_with_padding(words[start : start + length]), length].add(
                item_id
            )
    automaton = ahocorasick.Automaton()
    for (pattern, length), item_ids in ids_by_ngram.items():
        automaton.add_word(pattern, (length, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _find_hits(automaton_bc) -> Column:
    def scan_batch(texts: pa.Array) -> list[tuple]:
        return [
            _search_text(automaton_bc.value, text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    return map_texts(scan_batch, text_of("text"), _HITS_SCHEMA)


def _search_text(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    words = _words(text)
    matches = list(automaton.iter(_join_with_padding(words))) if len(automaton) else []
    if not matches:
        return len(words), [], []

    space_offsets = np.cumsum([len(word) + 1 for word in words])
    ends = np.searchsorted(space_offsets, [position for position, _ in matches]) + 1
    starts = ends - [length for _, (length, _) in matches]
    n_bins = len(words) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=n_bins) - np.bincount(ends, minlength=n_bins)
    )
    runs = np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2).tolist()

    word_offsets = [word.span() for word in _WORD.finditer(text.decode())]
    spans = [
        (word_offsets[start][0], word_offsets[end - 1][1], start, end)
        for start, end in runs
    ]
    item_ids = frozenset().union(*{ids for _, (_, ids) in matches})
    return len(words), sorted(item_ids), spans


def _merge_hits(left: Column, right: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = F.element_at(acc, -1)
        extended = last.withField("end", span["end"]).withField(
            "end_word", span.end_word
        )
        return (
            F.when(span.first_word > last.end_word, F.array_append(acc, span))
            .when(span.end_word <= last.end_word, acc)
            .otherwise(F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended))
        )

    spans = F.sort_array(F.concat(left.spans, right.spans))
    return F.struct(
        right.n_words.alias("n_words"),
        F.sort_array(F.array_union(left.item_ids, right.item_ids)).alias("item_ids"),
        F.aggregate(spans, F.slice(spans, 1, 1), merge_span).alias("spans"),
    )
