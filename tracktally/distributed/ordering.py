"""Lag, running totals and row numbers over groups of any size.

A window function processes each group in a single task. This module splits each group into
ordered buckets, runs the window within each bucket, and uses one summary row per bucket to carry
state across bucket boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tracktally.settings import SEED, max_group_rows
from tracktally.storage.scratch import materialize

# Not configurable, because `with_shuffled_index` must assign the same indices on every cluster.
_LEAST_INDEX_BUCKETS = 16384
_ROWS_PER_INDEX_BUCKET = 500_000


def with_lag_in_task(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    ties: bool = False,
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row. Each group must fit in one task.

    If `ties` is set, rows may share an `order_col` value, and all tied rows get the row preceding
    the tie. `order_col` must then be included in `columns`.
    """
    lagged = F.lag(F.struct(*columns)).over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    )
    df = df.withColumn("previous", lagged)
    if not ties:
        return df
    before_tie = F.when(
        F.col("previous")[order_col] < F.col(order_col), F.col("previous")
    )
    shared_previous = F.first(before_tie, ignorenulls=True).over(
        Window.partitionBy(*group_cols, order_col)
    )
    return df.withColumn("previous", shared_previous)


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    ties: bool = False,
) -> DataFrame:
    """Add `previous` as `with_lag_in_task` does, for groups of any size.

    `order_col` must hold integers. Each bucket covers a fixed-width range of it, which bounds the
    bucket size without an extra shuffle. The per-bucket summaries are range-partitioned only if
    a group could have too many buckets for one task.
    """
    max_rows = max_group_rows(df.sparkSession)
    min_order, max_order = df.agg(F.min(order_col), F.max(order_col)).first()
    order_span = 0 if min_order is None else max_order - min_order
    if order_span < max_rows:
        return with_lag_in_task(df, group_cols, order_col, columns, ties)

    def get_last_rows(input_df: DataFrame, bucket_col: str, sort_col: str) -> DataFrame:
        last_values = (F.max_by(name, sort_col).alias(name) for name in columns)
        return input_df.groupBy(*group_cols, bucket_col).agg(*last_values)

    def lag_across_buckets(
        input_df: DataFrame, bucket_col: str, sort_col: str, carry_df: DataFrame
    ) -> DataFrame:
        keys = [*group_cols, bucket_col]
        boundary_df = carry_df.filter("previous IS NOT NULL").selectExpr(
            *keys, "previous AS carried"
        )
        return (
            with_lag_in_task(
                input_df, keys, sort_col, columns, ties and sort_col == order_col
            )
            .join(boundary_df, keys, "left")
            .withColumn("previous", F.coalesce("previous", "carried"))
            .drop(bucket_col, "carried")
        )

    bucket_width = max(1, max_rows // 16)
    bucketed_df = df.withColumn("stretch", F.expr(f"{order_col} div {bucket_width}"))
    last_rows_df = get_last_rows(bucketed_df, "stretch", order_col)
    if order_span // bucket_width < max_rows:
        carry_df = with_lag_in_task(last_rows_df, group_cols, "stretch", columns)
    else:
        last_rows_df = _range_partition(last_rows_df, [*group_cols, "stretch"])
        outer_carry_df = with_lag_in_task(
            get_last_rows(last_rows_df, "piece", "stretch"),
            group_cols,
            "piece",
            columns,
        )
        carry_df = lag_across_buckets(last_rows_df, "piece", "stretch", outer_carry_df)
    return lag_across_buckets(bucketed_df, "stretch", order_col, carry_df)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add each group's inclusive running sum as `<column>_so_far` and total as `<column>_in_all`.

    `order_cols` must have no ties. The buckets are range partitions, so they stay balanced
    regardless of the value distribution.
    """
    df = materialize(df)
    if df.count() <= max_group_rows(df.sparkSession):
        return _running_sum_in_task(df, group_cols, order_cols, value_cols)
    return _running_sum_across_partitions(
        _range_partition(df, [*group_cols, *order_cols]),
        group_cols,
        order_cols,
        value_cols,
    )


def with_shuffled_index(
    df: DataFrame,
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    seed: int = SEED,
    n_rows: int = 0,
) -> DataFrame:
    """Add `index`, a zero-based row number per group, in a pseudo-random order of `key_cols`.

    The indices depend only on the keys and the seed, not on input order or partitioning. `df` is
    evaluated twice. Pass `n_rows` if it may have billions of rows, to keep the buckets small.
    """
    n_buckets = max(_LEAST_INDEX_BUCKETS, n_rows // _ROWS_PER_INDEX_BUCKET)
    bucket = F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(n_buckets))
    bucketed_df = df.withColumns({"piece": bucket, "one": F.lit(1)})
    numbered_df = _running_sum_across_partitions(
        bucketed_df, group_cols, key_cols, ["one"]
    )
    return numbered_df.select(*df.columns, (F.col("one_so_far") - 1).alias("index"))


def _range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep partition IDs stable across reads.
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("piece", F.spark_partition_id())
    )


def _running_sum_across_partitions(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    keys = [*group_cols, "piece"]
    totals_df = bucketed_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = _running_sum_in_task(
        totals_df, group_cols, ["piece"], value_cols
    ).selectExpr(
        *keys,
        *(f"{name}_so_far - {name} AS {name}_so_far" for name in value_cols),
        *(f"{name}_in_all" for name in value_cols),
    )
    bucket_window = _cumulative_window(keys, order_cols)
    running_sums = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(bucket_window)
        for name in value_cols
    }
    return (
        bucketed_df.join(offsets_df, keys, "left")
        .withColumns(running_sums)
        .drop("piece")
    )


def _running_sum_in_task(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    running_window = _cumulative_window(group_cols, order_cols)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in value_cols
    }
    group_totals = {
        f"{name}_in_all": F.sum(name).over(group_window) for name in value_cols
    }
    return df.withColumns(running_sums | group_totals)


def _cumulative_window(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
