"""Per-group quantiles of multiple columns: single-task, approximate, or distributed exact.

Each function returns one row per group with `<column>_count`, the number of non-null values,
and `<column>_quantiles`, an array that is null if there are none. The exact quantile p of n
sorted values is at position p * (n - 1), with linear interpolation.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.distributed.ordering import with_running_totals
from tracktally.storage.scratch import materialize

QUARTILES = (0.25, 0.5, 0.75)

# The rank error of a sketch is at most n / _ACCURACY.
_ACCURACY = 2000

# Brackets extend three times the rank error on each side. At or above the minimum group size, one
# rank error also covers the adjacent ranks needed for interpolation; smaller groups skip bracketing.
_BRACKET_MARGIN = 3 / _ACCURACY
_MIN_VALUES_TO_BRACKET = 2 * _ACCURACY


def quantiles_in_task(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probs: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Compute exact quantiles for groups that fit in a single task's memory."""
    probs_col = F.lit(list(probs))
    return _aggregate_quantiles(
        df, by, columns, lambda name: F.percentile(name, probs_col)
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probs: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Estimate quantiles in one pass using mergeable sketches, with at most 0.05% rank error."""
    probs_col = F.lit(list(probs))
    return _aggregate_quantiles(
        df, by, columns, lambda name: F.percentile_approx(name, probs_col, _ACCURACY)
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probs: Sequence[float] = QUARTILES,
    max_groups: int | None = None,
    sketches_per_task: int = 256,
) -> DataFrame:
    """Compute exact quantiles for groups of any size in two scans, without shuffling input rows.

    The first scan uses sketches to estimate a narrow bracket around each quantile. The second
    counts each distinct value inside the brackets and treats each gap between them as one bin. A
    running total over this histogram, about 1% of the input size, then locates the target ranks.
    """
    brackets_df = materialize(
        _estimate_brackets(df, by, columns, probs, sketches_per_task)
    )
    stack_args = ", ".join(
        f"{index}, {name}, {name}_count, {name}_quantiles"
        for index, name in enumerate(columns)
    )
    group_cols = [*by, "column_no", "n_values"]
    histogram_df = (
        join_lookup_table(df.select(*by, *columns), brackets_df, by, at_most=max_groups)
        .selectExpr(
            *by,
            f"stack({len(columns)}, {stack_args}) AS (column_no, raw, n_values, edges)",
        )
        .withColumn("edge", _nearest_edge_below(len(probs)))
        .selectExpr(
            "*", "coalesce(edge, raw) AS value", "edge IS NOT NULL AS is_stretch"
        )
        .groupBy(*group_cols, "value", "is_stretch")
        .agg(F.count("raw").alias("n"))
    )
    quantiles_sql = ", ".join(map(_interpolated_quantile_sql, probs))
    quantiles_df = (
        with_running_totals(histogram_df, group_cols, ["value", "is_stretch"], ["n"])
        .groupBy(*group_cols)
        .agg(F.expr(f"if(n_values > 0, array({quantiles_sql}), null) AS quantiles"))
    )
    return quantiles_df.groupBy(*by).agg(
        *(
            F.expr(
                f"any_value({source_col}) FILTER (WHERE column_no = {index}) AS {name}_{suffix}"
            )
            for source_col, suffix in [
                ("n_values", "count"),
                ("quantiles", "quantiles"),
            ]
            for index, name in enumerate(columns)
        )
    )


def _estimate_brackets(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probs: Sequence[float],
    sketches_per_task: int,
) -> DataFrame:
    """Estimate the lower and upper bound of each quantile with a two-stage aggregation.

    Input partitions are assigned to slices round-robin to limit the sketches merged per task.
    The overall quantile lies between the minimum and maximum of the per-slice quantiles.
    """
    edges = [
        min(1.0, max(0.0, p + offset))
        for p in sorted(probs)
        for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    n_slices = math.ceil(df.rdd.getNumPartitions() / sketches_per_task)
    if n_slices <= 1:
        return approx_quantiles(df, by, columns, edges)

    def merge_brackets(name: str) -> Column:
        edge_aggs = zip(range(len(edges)), [F.min, F.max] * len(probs))
        return F.array(*(agg_fn(F.col(name)[i]) for i, agg_fn in edge_aggs)).alias(name)

    sliced_df = df.withColumn("slice", F.spark_partition_id() % n_slices)
    return (
        approx_quantiles(sliced_df, [*by, "slice"], columns, edges)
        .groupBy(*by)
        .agg(
            *(F.sum(f"{name}_count").alias(f"{name}_count") for name in columns),
            *(merge_brackets(f"{name}_quantiles") for name in columns),
        )
    )


def _aggregate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    quantile_fn: Callable[[str], Column],
) -> DataFrame:
    return df.groupBy(*by).agg(
        *(F.expr(f"count({name}) AS {name}_count") for name in columns),
        *(quantile_fn(name).alias(f"{name}_quantiles") for name in columns),
    )


def _nearest_edge_below(n_brackets: int) -> Column:
    """Return the upper edge of the nearest bracket below `raw`, or null if it is in a bracket."""
    cases = [f"WHEN raw IS NULL OR n_values < {_MIN_VALUES_TO_BRACKET} THEN null"]
    prev_high = "double('-inf')"
    for bracket in range(n_brackets):
        low = f"edges[{2 * bracket}]"
        high = f"edges[{2 * bracket + 1}]"
        cases.append(f"WHEN raw < {low} THEN {prev_high} WHEN raw <= {high} THEN null")
        prev_high = high
    return F.expr(f"CASE {' '.join(cases)} ELSE {prev_high} END")


def _interpolated_quantile_sql(share: float) -> str:
    position = f"((n_values - 1) * {share}D)"
    lower = _value_at_rank_sql(f"floor({position})")
    upper = _value_at_rank_sql(f"ceil({position})")
    return f"{lower} + ({upper} - {lower}) * ({position} % 1)"


def _value_at_rank_sql(rank: str) -> str:
    value = "if(is_stretch, raise_error('A quantile lies outside its sketched bracket'), value)"
    return f"max(if({rank} BETWEEN n_so_far - n AND n_so_far - 1, {value}, null))"
