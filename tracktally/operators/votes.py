"""Aggregate detection predictions into object votes, counts per recording name and a mean error.

Every step uses partial aggregation, so very long tracks or recordings do not cause skew.
`group_cols` lists additional grouping columns, such as a run or a model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracktally.functions.errors import is_degraded, percent_error
from tracktally.functions.numbers import snap_to_zero
from tracktally.schemas import OBJECT_KEY
from tracktally.settings import Policy

VOTE_COUNT_COLUMNS = ("n_rows", "n_true", "n_pred")


def count_votes(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    weight: str = "1",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count rows (`n_rows`), positive labels (`n_true`) and positive votes (`n_pred`) per object.

    Each row is weighted by the SQL expression `weight`. `also` lists additional aggregates.
    """
    return (
        predictions.filter(f"{weight} > 0")
        .groupBy(*group_cols, *OBJECT_KEY)
        .agg(
            F.expr(f"sum({weight}) AS n_rows"),
            F.expr(f"sum(if(y, {weight}, 0)) AS n_true"),
            F.expr(f"sum(if(y_pred, {weight}, 0)) AS n_pred"),
            *also,
        )
    )


def merge_vote_counts(
    vote_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum each object's partial vote counts, such as those computed per file."""
    return vote_counts.groupBy(*group_cols, *OBJECT_KEY).agg(
        *(F.sum(name).alias(name) for name in VOTE_COUNT_COLUMNS)
    )


def majority(n_votes: str, n_rows: str = "n_rows") -> Column:
    """Return 1 if `n_votes` is a strict majority of `n_rows`, otherwise 0 (including ties)."""
    return F.expr(f"int(2 * ({n_votes}) > {n_rows})")


def with_majority_vote(vote_counts: DataFrame) -> DataFrame:
    """Add each object's ground truth `y`, fractional for mixed labels, and majority `y_pred`."""
    return vote_counts.withColumns(
        {
            "y": F.expr("n_true / n_rows"),
            "share_pred": F.expr("n_pred / n_rows"),
            "y_pred": majority("n_pred"),
        }
    )


def vote_objects(
    predictions: DataFrame, group_cols: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return one row per object with its ground truth and majority-vote prediction."""
    return with_majority_vote(count_votes(predictions, group_cols, weight))


def with_outcome(votes: DataFrame) -> DataFrame:
    """Add each object's majority label `is_real`, and flag false negatives and false positives."""
    return votes.withColumn("is_real", F.expr("2 * n_true > n_rows")).withColumns(
        {
            "is_miss": F.expr("is_real AND y_pred = 0"),
            "is_false_alarm": F.expr("NOT is_real AND y_pred = 1"),
        }
    )


def count_objects(
    votes: DataFrame, group_cols: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Return the total, true (`y`) and predicted (`y_pred`) object counts per recording name."""
    return votes.groupBy(*group_cols, "name").agg(
        F.expr("count(*) AS n_objects"),
        F.expr("sum(y) AS y"),
        F.expr("double(sum(y_pred)) AS y_pred"),
        *also,
    )


def with_count_error(counts: DataFrame) -> DataFrame:
    """Add `diff` and the percent `error`.

    False negatives and false positives cancel out within a recording name.
    """
    return counts.withColumns(
        {"diff": snap_to_zero("y - y_pred"), "error": percent_error("y", "y_pred")}
    )


def build_count_report(
    predictions: DataFrame, group_cols: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return the true count, predicted count and count error per recording name."""
    return with_count_error(
        count_objects(vote_objects(predictions, group_cols, weight), group_cols)
    )


def summarize_errors(
    report: DataFrame, group_cols: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Compute the max and mean absolute difference and error, weighting recording names equally."""
    return report.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_names"),
        F.expr("max(abs(diff)) AS max_diff"),
        F.expr("avg(abs(diff)) AS mean_diff"),
        F.expr("max(error) AS max_error"),
        F.expr("avg(error) AS mean_error"),
        *also,
    )


def flag_degraded(
    summary: DataFrame,
    max_error: float = Policy.max_error,
    error_col: str = "mean_error",
) -> DataFrame:
    """Add `degraded`: whether the error breaches the retraining threshold."""
    return summary.withColumn("degraded", is_degraded(error_col, max_error))
