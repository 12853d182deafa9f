"""Mix sources by temperature sampling: weights are token shares raised to an exponent in [0, 1].

The exponent is found by bisection. Each source then gets its share of a token budget. Its documents
are hash-partitioned into blocks, and every epoch is a new permutation of those blocks, truncated
when the budget is reached. No step holds more than one block, regardless of source size.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.distributed.ordering import with_running_totals
from tracktally.llm.frames import column, text_of
from tracktally.settings import SEED
from tracktally.storage.scratch import materialize

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixtureSettings:
    """Configuration for source mixing.

    `target_entropy` is the desired entropy of the weights, in bits. If unset, `evenness`
    interpolates between the corpus's own entropy and that of uniform weights. The entropy is capped
    so that no source is repeated more than `max_epochs` times. `budget` is the target token count
    and defaults to the corpus size.
    """

    evenness: float = 0.9
    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 16
    seed: int = SEED


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, mixture: MixtureSettings
) -> float:
    """Return the exponent for a corpus where `n_sources[i]` sources have `sizes[i]` tokens each."""
    total = float(sizes @ n_sources)
    budget = total if mixture.budget is None else mixture.budget
    if budget > mixture.max_epochs * total:
        raise ValueError(
            f"{budget} tokens need more than {mixture.max_epochs} epochs of the corpus"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ n_sources)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ n_sources

    def peak_epochs(exponent: float) -> float:
        return (budget * weights(exponent) / sizes).max()

    target = mixture.target_entropy
    if target is None:
        target = entropy(1) + mixture.evenness * (entropy(0) - entropy(1))
    target_exponent = _find_min_exponent(lambda exponent: entropy(exponent) < target)
    return max(
        target_exponent,
        _find_min_exponent(
            lambda exponent: peak_epochs(exponent) <= mixture.max_epochs
        ),
    )


def with_source_budgets(
    sizes: DataFrame, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Add `weight` and `budget` to a table with each source's positive `source_tokens`."""
    # Safe to collect: N tokens in total allow fewer than sqrt(2N) distinct source sizes.
    histogram = (
        sizes.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    tokens, n_sources = (
        values.to_numpy().astype(float) for values in histogram.columns
    )
    exponent = choose_exponent(tokens, n_sources, mixture) if len(tokens) else 1.0
    weight = F.pow("source_tokens", exponent) / (
        float(tokens**exponent @ n_sources) or 1.0
    )
    budget = float(tokens @ n_sources if mixture.budget is None else mixture.budget)
    return sizes.withColumns(
        {"weight": weight, "budget": F.round(weight * budget).cast("long")}
    )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureSettings = MixtureSettings(),
    doc_id: str = "doc_id",
    source: str = "source",
    n_tokens: str = "n_tokens",
) -> DataFrame:
    """Return one row per sampled document and `epoch`, with its source `weight` and `position`.

    `position` runs from 0 to 1 through each source's budget, so ordering by it interleaves all
    sources evenly. A document is included if it starts within the budget and is never truncated,
    so a source exceeds its budget by less than one document. The result does not depend on
    partitioning.

    Null is treated as its own source. Null and negative token counts are treated as 0; such
    documents use no budget, but a source with no tokens is dropped. Duplicate rows and rows with a
    null id all count. Output columns replace input columns of the same name, and empty input gives
    an empty result. `docs` is scanned three times, twice with its other columns pruned.
    """
    tokens = F.greatest(column(n_tokens).cast("long"), F.lit(0))
    df = docs.select(
        F.struct(column(source).alias("name")).alias("source"),
        tokens.alias("tokens"),
        F.xxhash64(F.lit(mixture.seed), column(doc_id), tokens).alias("lot"),
        F.struct("*").alias("doc"),
    )
    sizes = df.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    sources = with_source_budgets(
        materialize(sizes.filter("source_tokens > 0")), mixture
    )

    n_blocks = F.ceil(F.col("source_tokens") / mixture.block_tokens)
    bucketed_docs = join_lookup_table(df, sources, ["source"], "inner").withColumn(
        "block", F.pmod("lot", n_blocks)
    )
    block_window = Window.partitionBy("source", "block").orderBy("lot")
    running_tokens = F.sum("tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sampled = (
        bucketed_docs.withColumn("into_block", running_tokens - F.col("tokens"))
        .join(_compute_block_offsets(bucketed_docs, mixture.seed), ["source", "block"])
        .withColumn("start", F.col("block_start") + F.col("into_block"))
        .filter("start < budget OR (epoch + 1) * source_tokens <= budget")
    )
    new_cols = {
        "weight": sampled.weight,
        "epoch": sampled.epoch,
        "position": sampled.start / sampled.budget,
    }
    doc_cols = [
        sampled.doc[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    ]
    return sampled.select(
        *doc_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, as a fallback when no tokenizer is available."""
    return F.regexp_count(text_of(text), F.lit(r"\S++")).cast("long")


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent satisfying a monotonic `predicate`, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_block_offsets(bucketed_docs: DataFrame, seed: int) -> DataFrame:
    """Return each block's starting token offset within its source's stream, for each epoch."""
    blocks = bucketed_docs.groupBy("source", "source_tokens", "budget", "block")
    blocks = blocks.agg(F.sum("tokens").alias("tokens")).filter("budget > 0")
    epochs = F.sequence(F.lit(0), F.expr("(budget - 1) div source_tokens").cast("int"))
    schedule = blocks.withColumn("epoch", F.explode(epochs))
    schedule = schedule.withColumn(
        "place", F.xxhash64(F.lit(seed), "source", "epoch", "block")
    )
    ordered = with_running_totals(
        schedule, ["source"], ["epoch", "place", "block"], ["tokens"]
    )
    return ordered.selectExpr(
        "source", "block", "epoch", "tokens_so_far - tokens AS block_start"
    )
