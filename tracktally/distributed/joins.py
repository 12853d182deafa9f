"""A skew-resistant many-to-one join that avoids shuffling all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.settings import max_broadcast_rows, max_group_rows
from tracktally.storage.scratch import materialize


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    at_most: int | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per join key; `how` is left, inner, semi or anti.

    A small lookup table is broadcast. Its rows are counted unless `at_most` gives an upper bound.
    For a large lookup table, only the rows for the hottest keys are broadcast, and the remaining
    non-skewed keys use a sort-merge join. Both inputs may be evaluated more than once, so pass
    plain table scans.
    """
    on = list(on)
    broadcast_limit = max_broadcast_rows(df.sparkSession)
    if (lookup_df.count() if at_most is None else at_most) <= broadcast_limit:
        return df.join(F.broadcast(lookup_df), on, how)

    # Force a sort-merge join, or Spark would still broadcast a side whose files compress well.
    merge_lookup_df = lookup_df.hint("merge")
    hot_keys_df = F.broadcast(_find_hot_keys(df, on, broadcast_limit))
    if hot_keys_df.isEmpty():
        return df.join(merge_lookup_df, on, how)
    # Use null-safe equality: a key containing null never matches, but its rows still hash to one task.
    is_hot = F.expr(" AND ".join(f"{name} <=> hot_{name}" for name in on))
    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys_df, is_hot, "semi"))
    skewed_df = df.join(hot_keys_df, is_hot, "semi").join(hot_lookup_df, on, how)
    non_skewed_df = df.join(hot_keys_df, is_hot, "anti").join(merge_lookup_df, on, how)
    return skewed_df.unionByName(non_skewed_df)


def _find_hot_keys(df: DataFrame, on: list[str], max_keys: int) -> DataFrame:
    key_counts_df = df.groupBy(*on).agg(F.count("*").alias("key_rows"))
    hot_keys_df = key_counts_df.filter(
        F.col("key_rows") > max_group_rows(df.sparkSession)
    )
    top_keys_df = hot_keys_df.orderBy(F.desc("key_rows")).limit(max_keys)
    return materialize(
        top_keys_df.selectExpr(*(f"{name} AS hot_{name}" for name in on))
    )
