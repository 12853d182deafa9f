"""Detect and redact PII using validated patterns and a conditional random field (CRF).

The patterns match standard formats. The CRF uses the shapes of words and their neighbours to find
what the patterns miss: obfuscated addresses, national phone formats, account numbers, names with
titles, passwords and keys. Tagging takes a single pass over the texts, with no shuffle.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.llm.chain_crf import BORDER, OUTSIDE, ChainCrf
from tracktally.llm.frames import (
    column,
    deterministic_sample,
    text_of,
    with_struct_fields,
)
from tracktally.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    fails_validation,
    find_pattern_spans,
)
from tracktally.llm.texts import map_texts, split_words, word_shapes

# BIO tagging: the kind at index n uses tag 2n + 1 for its first word and 2n + 2 for the rest.
KINDS = (*PATTERN_KINDS, "national_id", "iban", "name", "credential")
# Cue words that signal PII. These are kept verbatim; all other words are reduced to word shapes.
CUES = (
    *(
        "email",
        "[at]",
        "(at)",
        "[dot]",
        "(dot)",
        "ip",
        "card",
        "phone",
        "tel",
        "call",
        "fax",
    ),
    *(
        "ssn",
        "iban",
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "password",
        "token",
        "secret",
        "bearer",
    ),
)
MAX_EXAMPLES = 5000
MAX_EXAMPLE_CHARS = 1000

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_WORD = re.compile(r"[^ \t-\r]+")
_TOKEN_CORE = re.compile(r"(?:\+|\((?=[0-9]+\)))?[^\W_](?:.*[^\W_])?", re.DOTALL)
_REPEATED_CHARS = re.compile(r"(.)\1+")
_LETTER_RUN = re.compile("([Aa])\\1+")


def train_tagger(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
) -> ChainCrf:
    """Train the CRF on up to `max_examples` labelled texts of at most `max_chars` characters each.

    `labelled` has a `text` column and a `spans` column of (kind, start, end), with kinds from
    `KINDS`. Null spans are ignored. A CRF trained on no examples tags nothing.
    """
    examples = labelled.select(text_of("text").alias("text"), "spans")
    sample = deterministic_sample(
        examples.filter(F.length("text") <= max_chars), max_examples
    ).collect()
    symbols, symbol_features, _ = _encode_texts(
        pa.array([row.text for row in sample], pa.string())
    )
    tags = [OUTSIDE]
    for text, spans in sample:
        valid_spans = [span for span in spans or () if span and None not in span]
        tags += [
            *(_get_word_tag(word, valid_spans) for word in _WORD.finditer(text)),
            OUTSIDE,
        ]
    return ChainCrf.fit(symbols, symbol_features, np.array(tags), 1 + 2 * len(KINDS))


def find_personal_data(
    docs: DataFrame, tagger: ChainCrf, text: str = "text"
) -> DataFrame:
    """Add a `spans` column of (kind, start, end, by_pattern), ordered by kind and start.

    Offsets are in code points, with exclusive ends. All pattern spans are kept, even if different
    kinds overlap. CRF spans are added unless they are covered by pattern spans or fail validation
    for their kind.

    Null and empty texts have no spans, long texts are not truncated, duplicate rows are preserved,
    and empty input produces empty output. An existing `spans` column is replaced.
    """
    spans = map_texts(
        lambda texts: list(_detect_spans(texts, tagger)), text_of(text), _SPANS_SCHEMA
    )
    return with_struct_fields(docs, F.struct(spans.alias("spans")))


def redact_personal_data(
    docs: DataFrame, tagger: ChainCrf, text: str = "text"
) -> DataFrame:
    """Replace the spans detected by `find_personal_data` with placeholders such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans
    (including nulls) and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        detections = zip(texts, _detect_spans(texts, tagger))
        return [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in detections
        ]

    redacted = F.coalesce(
        map_texts(redact_batch, text_of(text), "string"), column(text)
    ).alias(text)
    return docs.select(
        *(redacted if name == text else column(name) for name in docs.columns)
    )


def _detect_spans(texts: pa.Array, tagger: ChainCrf) -> Iterator[list[tuple]]:
    symbols, symbol_features, boundaries = _encode_texts(texts)
    tags = tagger.tag(symbols, symbol_features)
    prefilter_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for text, may_match, (start, end) in zip(
        texts, prefilter_mask, pairwise(boundaries)
    ):
        text_tags = tags[start + 1 : end]
        pattern_spans = find_pattern_spans(text.as_py()) if may_match else []
        tagger_spans = (
            _extract_tagger_spans(text.as_py(), text_tags, pattern_spans)
            if text_tags.any()
            else []
        )
        spans = [
            *((*span, True) for span in pattern_spans),
            *((*span, False) for span in tagger_spans),
        ]
        yield sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1:]))


def _extract_tagger_spans(
    text: str, tags: np.ndarray, pattern_spans: list[Span]
) -> Iterator[Span]:
    word_spans = [word.span() for word in _WORD.finditer(text)]
    covered = np.zeros(len(text), bool)
    for _, start, end in pattern_spans:
        covered[start:end] = True

    kind_ids = (tags + 1) // 2
    is_continuation = (
        (tags % 2 == 0) & (tags != OUTSIDE) & (np.diff(kind_ids, prepend=0) == 0)
    )
    first_indices = np.flatnonzero((tags != OUTSIDE) & ~is_continuation)
    last_indices = np.flatnonzero(
        (tags != OUTSIDE) & ~np.append(is_continuation[1:], False)
    )
    has_begin_tag = tags[first_indices] % 2 == 1
    for first, last in zip(first_indices[has_begin_tag], last_indices[has_begin_tag]):
        kind = KINDS[kind_ids[first] - 1]
        core = _TOKEN_CORE.search(text, word_spans[first][0], word_spans[last][1])
        if (
            core
            and not covered[slice(*core.span())].all()
            and not fails_validation(kind, core[0])
        ):
            yield kind, *core.span()


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, list[list[str]], np.ndarray]:
    """Encode texts as one sequence; return its symbols, per-symbol features and text boundaries."""
    words, offsets = split_words(texts)
    is_cue = pc.is_in(
        pc.ascii_rtrim(pc.ascii_lower(words), ".:"), pa.array(CUES, words.type)
    )
    forms = pc.if_else(is_cue, words, word_shapes(words)).dictionary_encode()
    symbols = np.insert(forms.indices.to_numpy().astype(np.int64) + 1, offsets, BORDER)
    symbol_features = [["border"], *map(_features, forms.dictionary.to_pylist())]
    return symbols, symbol_features, offsets + np.arange(len(offsets))


def _features(form: str) -> list[str]:
    if (cue := form.lower().rstrip(".:")) in CUES:
        return ["any", f"cue={cue}", f"cue as written={form}"]
    if not (match := _TOKEN_CORE.search(form)):
        return ["any", "no letter or digit"]
    core = match[0]
    punctuation = re.sub("[Aa9]", "", core)
    short_shape = _REPEATED_CHARS.sub(r"\1", core)
    char_classes = "".join(sorted(set(core)))
    return [
        "any",
        "shape=" + _LETTER_RUN.sub(r"\1\1", core),
        f"outline={short_shape}",
        f"marks={punctuation}",
        f"classes={char_classes}",
        f"classes={char_classes} length={len(core).bit_length()}",
        f"classes={char_classes} runs={min(len(short_shape), 6)}",
        f"digits={min(core.count('9'), 21)}",
        f"opening={form[: match.start()][-1:]} length={len(core).bit_length()}",
        f"head={core[:4]} length={min(len(core), 41)} classes={char_classes}",
        f"ending={form[match.end() :][:1]}",
    ]


def _get_word_tag(word: re.Match, spans: list[Span]) -> int:
    for kind, start, end in spans:
        if start < word.end() and word.start() < end:
            return 2 * KINDS.index(kind) + (1 if word.start() <= start else 2)
    return OUTSIDE
