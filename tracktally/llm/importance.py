"""Score and filter documents for quality using importance resampling.

Two bag-of-n-grams models over hashed buckets are fitted, one to target text and one to the whole
raw corpus. A document's weight is its likelihood ratio, and Gumbel top-k samples by weight
without replacement (Xie et al., "Data Selection for Language Models via Importance Resampling").
The features are unigrams and bigrams of both words and word shapes.

Smoothing would mask words that target text avoids, such as insults. When the labels show that their
absence is significant, the target model gives these off-target ("foreign") words near-zero
probability.

Duplicates add no evidence, so both models, the foreign words and the threshold are fitted to one
text per group of exact or near duplicates. Every row is then scored on its own text.
"""

import math
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.distributed.ordering import with_running_totals
from tracktally.llm.frames import (
    column,
    deterministic_sample,
    text_of,
    with_struct_fields,
)
from tracktally.llm.near_duplicates import near_duplicate_groups
from tracktally.llm.texts import (
    iter_chunks,
    combine,
    hash_words,
    limit_arrow_batch_size,
    map_texts,
    split_words,
    word_shapes,
)
from tracktally.settings import SEED
from tracktally.storage.scratch import materialize

N_BUCKETS = 1 << 17
# Added to both counts of a bucket, so that rare, uninformative n-grams get a log ratio near 0.
SMOOTHING = 10.0
# Scores are normalized to a passage of this many words. Otherwise a small bias, summed over a long
# good text, would outweigh the strong evidence against a short bad one.
PASSAGE_WORDS = 128
MAX_CALIBRATION_ROWS = 200_000

# Foreign words are rare, so they need more buckets to avoid hash collisions with common ones.
N_WORD_BUCKETS = 1 << 20
# The evidence against a word is the log likelihood ratio of "bad documents use it FOREIGN_ODDS
# times as often as good ones" to "both use it equally". The penalty saturates at FOREIGN_EVIDENCE.
FOREIGN_ODDS = 20.0
FOREIGN_EVIDENCE = 8.0
FOREIGN_LOG_RATIO = -100.0

_REPEATED_CHARS = re.compile(r"(.)\1\1+")


def count_ngrams(
    docs: DataFrame, text: str = "text", n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task pre-aggregates by bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for texts in iter_chunks(batch.column(0)):
                buckets = _to_buckets(_hash_ngrams(texts)[1], n_buckets)
                counts += np.bincount(buckets.ravel(), minlength=n_buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": used, "n": counts[used]})

    limit_arrow_batch_size(docs.sparkSession)
    partial = docs.select(text_of(text)).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def compute_log_ratios(
    target: np.ndarray, raw: np.ndarray, smoothing: float = SMOOTHING
) -> np.ndarray:
    """Return each bucket's smoothed log ratio of target probability to raw probability."""
    expected = raw * (target.sum() / max(1, raw.sum()))
    return np.log((target + smoothing) / (expected + smoothing))


def compute_foreign_log_ratios(labelled: DataFrame, text: str = "text") -> np.ndarray:
    """Return a log ratio per word bucket, negative if bad but almost no `good` documents use it.

    Counts are document frequencies and one document cannot make a word foreign, so deduplicate the
    input first. Null labels are ignored, and all ratios are 0 unless both classes contain words.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, N_WORD_BUCKETS), np.int64)
        for batch in batches:
            labels = batch["good"].to_numpy()
            for texts in iter_chunks(batch["text"]):
                text_idx, _, word_hashes = _words(texts)
                keys = np.sort(
                    text_idx * N_WORD_BUCKETS + _to_buckets(word_hashes, N_WORD_BUCKETS)
                )
                text_idx, buckets = np.divmod(
                    keys[np.diff(keys, prepend=-1) > 0], N_WORD_BUCKETS
                )
                np.add.at(counts, (labels[text_idx], buckets), 1)
                labels = labels[len(texts) :]
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"bucket": used, "bad": counts[0, used], "good": counts[1, used]}
        )

    limit_arrow_batch_size(labelled.sparkSession)
    df = labelled.select(
        text_of(text).alias("text"), F.col("good").cast("int")
    ).dropna()
    partial = df.mapInArrow(count_partition, "bucket long, bad long, good long")
    totals = materialize(
        partial.groupBy("bucket").sum("bad", "good").toDF(*partial.columns)
    )

    n_bad = F.col("bad")
    n_total = F.col("bad") + F.col("good")
    bad_fraction = totals.agg(F.sum(n_bad) / F.sum(n_total)).first()[0] or 0.0
    evidence_per_doc = math.log(FOREIGN_ODDS)
    evidence = n_bad * evidence_per_doc - n_total * math.log1p(
        bad_fraction * (FOREIGN_ODDS - 1)
    )
    strength = (evidence - evidence_per_doc) / (FOREIGN_EVIDENCE - evidence_per_doc)
    flagged = (
        totals.select("bucket", strength.alias("strength"))
        .filter("strength > 0")
        .toArrow()
    )
    buckets, strengths = (values.to_numpy() for values in flagged.columns)
    ratios = np.zeros(N_WORD_BUCKETS, np.float32)
    ratios[buckets] = FOREIGN_LOG_RATIO * np.minimum(1, strengths)
    return ratios


def log_weight(
    ratios: np.ndarray, text: str = "text", foreign: np.ndarray | None = None
) -> Column:
    """Return each text's log importance weight per `PASSAGE_WORDS` words, or 0 if it has none.

    The `foreign` penalty is not scaled up for short texts, where one such word may be noise.
    Nor is it diluted in long texts: it is at least that of the worst passage, minus one word.
    """
    foreign = np.zeros(1) if foreign is None else foreign

    def score_batch(texts: pa.Array) -> np.ndarray:
        text_idx, ngrams = _hash_ngrams(texts)
        n_passages = (
            np.maximum(1, np.bincount(text_idx, minlength=len(texts))) / PASSAGE_WORDS
        )
        totals = np.bincount(
            text_idx, ratios[_to_buckets(ngrams, len(ratios))].sum(axis=0), len(texts)
        )
        penalties = foreign[_to_buckets(ngrams[0], len(foreign))]
        mean_penalty = np.bincount(text_idx, penalties, len(texts)) / np.maximum(
            1, n_passages
        )
        worst_penalty = _min_passage_scores(text_idx, penalties, len(texts))
        return totals / n_passages + np.minimum(
            mean_penalty, worst_penalty - FOREIGN_LOG_RATIO
        )

    return map_texts(score_batch, text_of(text), "double")


def gumbel_noise(key_cols: Sequence[Column], seed: int = SEED) -> Column:
    """Return standard Gumbel noise from `key_cols` and `seed`, deterministic across retries."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 12) + 0.5
    ) / float(2**52)
    return -F.log(-F.log(uniform))


def gumbel_top_k(weighted: DataFrame, k: int) -> DataFrame:
    """Flag the top `k` rows by `sampling_key` (log weight plus Gumbel noise) as `selected`.

    The k-th key is found exactly, without a single-partition sort; rows that tie with it are all
    selected. `weighted` is read twice, so materialize it first.
    """
    keys = weighted.groupBy((-F.col("sampling_key")).alias("rank")).agg(
        F.count("*").alias("n")
    )
    ranked = with_running_totals(keys, [], ["rank"], ["n"])
    cutoff = (
        ranked.filter(F.col("n_so_far") - F.col("n") < k).agg(-F.max("rank")).first()[0]
    )
    selected = F.lit(False) if cutoff is None else F.col("sampling_key") >= cutoff
    return weighted.withColumn("selected", selected)


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    k: int | None = None,
    max_calibration_rows: int = MAX_CALIBRATION_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Return the id, `log_weight`, `sampling_key` and `selected` flag for every row.

    `labels` holds ids and a boolean `good`; good documents define the target distribution, and bad
    ones identify foreign words. By default, `k` is the number of documents above the threshold
    that best separates the two classes, fitted on at most `max_calibration_rows` labelled rows.
    Each group of exact or near duplicates is counted once, but selection applies to all rows.

    Null labels are ignored, and a document or group with conflicting labels counts as bad. Unless
    both classes are present, `k` defaults to all rows. Null and empty texts have the neutral log
    weight 0, and long texts are not truncated. Rows with a null id are treated as unlabelled.
    Duplicate rows get the same noise, so they are kept or dropped together. Other columns are
    ignored, and empty input gives an empty result.
    """
    df = docs.select(column(doc_id).alias("id"), text_of(text).alias("text"))
    return _resample(df, labels, doc_id, k, max_calibration_rows, seed).toDF(
        doc_id, "log_weight", "sampling_key", "selected"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    k: int | None = None,
    max_calibration_rows: int = MAX_CALIBRATION_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Return the rows of `docs` selected by `resample_by_quality`, with columns unchanged."""
    df = docs.select(
        column(doc_id).alias("id"),
        text_of(text).alias("text"),
        F.struct("*").alias("doc"),
    )
    resampled = _resample(df, labels, doc_id, k, max_calibration_rows, seed)
    return resampled.filter("selected").select("doc.*")


def _resample(
    df: DataFrame,
    labels: DataFrame,
    doc_id: str,
    k: int | None,
    max_rows: int,
    seed: int,
) -> DataFrame:
    labels = labels.select(column(doc_id).alias("id"), "good").dropna()
    labels = materialize(labels.groupBy("id").agg(F.min("good").alias("good")))
    df = df.withColumn("digest", F.xxhash64("text"))
    deduped, labels = _deduplicate_texts(df, labels)
    examples = join_lookup_table(deduped, labels, ["digest"], "inner")
    ratios = compute_log_ratios(
        count_ngrams(examples.filter("good")), count_ngrams(deduped)
    )
    weight = log_weight(ratios, foreign=compute_foreign_log_ratios(examples))

    weighted = with_struct_fields(df, F.struct(weight.alias("log_weight")))
    key = F.col("log_weight") + gumbel_noise([F.col("id"), F.col("text")], seed)
    weighted = materialize(weighted.withColumn("sampling_key", key).drop("text"))
    if k is None:
        labelled = join_lookup_table(
            weighted.select("digest", "log_weight"), labels, ["digest"], "inner"
        )
        sample = deterministic_sample(
            labelled.dropDuplicates(["digest"]), max_rows, seed
        ).toArrow()
        threshold = _find_best_threshold(
            sample["log_weight"].to_numpy(), sample["good"].to_numpy()
        )
        k = weighted.filter(F.col("log_weight") > threshold).count()
    return gumbel_top_k(weighted.drop("digest"), k)


def _deduplicate_texts(df: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one text per exact or near-duplicate group and their labels, both keyed by `digest`.

    The group representative is chosen in priority order: bad, then good, then unlabelled.
    """
    digest_stats = join_lookup_table(df.select("id", "digest"), labels, ["id"]).groupBy(
        "digest"
    )
    digest_stats = materialize(
        digest_stats.agg(F.count("*").alias("n"), F.min("good").alias("good"))
    )
    # Shuffle only the texts that have exact duplicates.
    texts = df.select("digest", "text")
    duplicates = digest_stats.filter("n > 1").select("digest")
    deduped = materialize(
        join_lookup_table(texts, duplicates, ["digest"], "semi").distinct()
    )
    texts = join_lookup_table(texts, duplicates, ["digest"], "anti").union(deduped)

    members = near_duplicate_groups(texts, doc_id="digest").join(digest_stats, "digest")
    first = F.min(
        F.struct(F.isnull("good").alias("unlabelled"), "good", "digest")
    ).alias("first")
    representatives = materialize(
        members.groupBy("component_id").agg(first).select("first.*")
    )
    redundant = materialize(
        digest_stats.select("digest").join(representatives, "digest", "anti")
    )
    return (
        join_lookup_table(texts, redundant, ["digest"], "anti"),
        representatives.select("digest", "good").dropna(),
    )


def _find_best_threshold(weights: np.ndarray, is_good: np.ndarray) -> float:
    """Return the lowest midpoint between adjacent weights that minimizes misclassified rows."""
    if is_good.all() or not is_good.any():
        return -np.inf
    # The target model was fitted on the good rows; unseen ones may not score as far above neutral.
    train_bias = max(0.0, np.median(weights[is_good]))
    values, inverse = np.unique(weights - train_bias * is_good, return_inverse=True)
    if len(values) < 2:
        return -np.inf
    error_reduction = np.cumsum(np.bincount(inverse, np.where(is_good, -1, 1)))[:-1]
    best = error_reduction.argmax()
    return (
        float(values[best : best + 2].mean()) if error_reduction[best] > 0 else -np.inf
    )


def _min_passage_scores(
    text_idx: np.ndarray, penalties: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's minimum sum of `penalties` over any `PASSAGE_WORDS` consecutive words."""
    hits = np.flatnonzero(penalties)
    # Pad between texts so that a sliding window never crosses into the next text.
    offsets = hits + text_idx[hits] * PASSAGE_WORDS
    bounds = np.column_stack(
        [np.arange(len(hits)), offsets.searchsorted(offsets + PASSAGE_WORDS)]
    )
    sums = np.add.reduceat(np.append(penalties[hits], 0), bounds.ravel(), dtype=float)[
        ::2
    ]
    min_scores = np.zeros(n_texts)
    np.minimum.at(min_scores, text_idx[hits], sums)
    return min_scores


def _to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets)).view(np.int64)


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return text indices, words, and hashes of the lowercased, punctuation-trimmed words."""
    words, bounds = split_words(texts)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return (
        text_idx,
        words,
        hash_words(pc.ascii_trim(pc.ascii_lower(words), string.punctuation)),
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and the hashes of the four n-grams ending at that word."""
    text_idx, words, word_hashes = _words(texts)
    is_first = np.diff(text_idx, prepend=-1) != 0

    def lag(hashes: np.ndarray) -> np.ndarray:
        return np.where(is_first, np.uint64(0), np.roll(hashes, 1))

    shapes = word_shapes(words).dictionary_encode()
    # The leading space prevents a collision between the shape `a` and the word "a".
    short_shapes = [
        " " + _REPEATED_CHARS.sub(r"\1\1", shape)
        for shape in shapes.dictionary.to_pylist()
    ]
    shape_hashes = hash_words(pa.array(short_shapes, pa.string()))[
        shapes.indices.to_numpy()
    ]
    # A word that repeats the previous word gets a distinct shape hash.
    shape_hashes = shape_hashes + (word_hashes == lag(word_hashes))
    ngrams = [
        word_hashes,
        combine(lag(word_hashes), word_hashes),
        shape_hashes,
        combine(lag(shape_hashes), shape_hashes),
    ]
    return text_idx, np.stack(ngrams)
