"""Compute the daily mean count error incrementally, without evaluating each day separately."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracktally.functions.errors import percent_error
from tracktally.operators.votes import VOTE_COUNT_COLUMNS, majority, merge_vote_counts
from tracktally.schemas import OBJECT_KEY


def compute_daily_mean_error(
    vote_deltas: DataFrame, end_date: date, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `mean_error` over all rows present as of each `check_date`, through `end_date`.

    `vote_deltas` holds each object's vote count changes per check date, negative for removed rows.
    The error for a recording name changes only on the few dates when one of its files is added or
    removed, so it is computed for those dates and forward-filled until the next change.
    """
    counts = _compute_cumulative_counts(
        _compute_object_deltas(vote_deltas, group_cols), group_cols
    )
    next_change = F.lead("check_date").over(
        Window.partitionBy(*group_cols, "name").orderBy("check_date")
    )
    intervals = (
        counts.withColumn(
            "until", F.coalesce(F.date_sub(next_change, 1), F.lit(end_date))
        )
        .withColumn("error", percent_error("y", "y_pred"))
        .groupBy(*group_cols, "check_date", "until")
        .agg(F.expr("sum(error) AS total"), F.expr("count(error) AS n_errors"))
    )
    return (
        intervals.withColumn(
            "check_date", F.expr("explode(sequence(check_date, until))")
        )
        .groupBy(*group_cols, "check_date")
        .agg(F.expr("try_divide(sum(total), sum(n_errors)) AS mean_error"))
    )


def _compute_object_deltas(
    vote_deltas: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each object's ground truth and prediction deltas on the dates its rows change."""
    cumulative_window = Window.partitionBy(*group_cols, *OBJECT_KEY).orderBy(
        "check_date"
    )
    daily_counts = (
        merge_vote_counts(vote_deltas, [*group_cols, "check_date"])
        .withColumnsRenamed({name: f"new_{name}" for name in VOTE_COUNT_COLUMNS})
        .withColumns(
            {
                name: F.sum(f"new_{name}").over(cumulative_window)
                for name in VOTE_COUNT_COLUMNS
            }
        )
    )
    y_true = F.expr("coalesce(try_divide(n_true, n_rows), 0)")
    prev_y_true = F.expr(
        "coalesce(try_divide(n_true - new_n_true, n_rows - new_n_rows), 0)"
    )
    prev_y_pred = majority("n_pred - new_n_pred", "n_rows - new_n_rows")
    return daily_counts.withColumns(
        {"y": y_true - prev_y_true, "y_pred": majority("n_pred") - prev_y_pred}
    )


def _compute_cumulative_counts(
    object_deltas: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    sum_cols = ("y", "y_pred", "new_n_true")
    cumulative_window = Window.partitionBy(*group_cols, "name").orderBy("check_date")
    return (
        object_deltas.groupBy(*group_cols, "name", "check_date")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in sum_cols})
        # Fractional deltas can leave floating-point error, so detect zero from the integer count.
        .withColumn("y", F.expr("if(new_n_true = 0, 0, y)"))
    )
