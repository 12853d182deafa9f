"""Distributed bootstrap of the mean, for groups of any size."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.distributed.ordering import with_shuffled_index
from tracktally.settings import SEED
from tracktally.storage.scratch import materialize


def bootstrap_mean(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    value_col: str,
    n_resamples: int = 2000,
    seed: int = SEED,
    block_rows: int = 1024,
) -> DataFrame:
    """Bootstrap the mean of `value_col` for each group.

    Returns `n`, `mean`, `std_error` and the 95% confidence interval bounds `low` and `high`.

    Each resample is exactly n draws with replacement. Rows are indexed by `key_cols` and split
    into blocks. Each block computes its share of a resample's draws, samples that many values,
    and returns only their sum.
    """

    @F.pandas_udf("array<double>")
    def sample_block_sums(
        values: pd.Series, index: pd.Series, n: pd.Series
    ) -> list[float]:
        block_idx = int(index.min()) // block_rows
        n_rows = int(n.iloc[0])
        # Bisect the block range down to this block, splitting the draws binomially. All blocks in
        # a range use the same seed, so they agree on the split without coordination.
        draw_counts = np.full(n_resamples, n_rows)
        low, high = 0, -(-n_rows // block_rows)
        while high - low > 1:
            middle = (low + high) // 2
            rows_in_range = min(high * block_rows, n_rows) - low * block_rows
            left_fraction = (middle - low) * block_rows / rows_in_range
            left_counts = np.random.default_rng([seed, low, high]).binomial(
                draw_counts, left_fraction
            )
            if block_idx < middle:
                draw_counts, high = left_counts, middle
            else:
                draw_counts = draw_counts - left_counts
                low = middle
        ordered_values = values.to_numpy()[np.argsort(index.to_numpy())]
        samples = np.random.default_rng([seed, low, high]).choice(
            ordered_values, draw_counts.sum()
        )
        return np.bincount(
            np.repeat(np.arange(n_resamples), draw_counts), samples, n_resamples
        )

    df = materialize(df.select(*group_cols, *key_cols, value_col))
    group_stats = materialize(
        df.groupBy(*group_cols).agg(
            F.count("*").alias("n"), F.avg(value_col).alias("mean")
        )
    )
    summary_cols = [*group_cols, "n", "mean"]
    return (
        with_shuffled_index(
            join_lookup_table(df, group_stats, group_cols), key_cols, group_cols, seed
        )
        .groupBy(*summary_cols, F.expr(f"index div {block_rows}"))
        .agg(sample_block_sums(value_col, "index", "n").alias("sums"))
        .selectExpr(*summary_cols, "posexplode(sums) AS (resample, total)")
        .groupBy(*summary_cols, "resample")
        .agg(F.expr("sum(total) / n AS resampled"))
        .groupBy(*summary_cols)
        .agg(
            F.expr("stddev_samp(resampled) AS std_error"),
            F.expr("percentile(resampled, 0.025) AS low"),
            F.expr("percentile(resampled, 0.975) AS high"),
        )
    )
