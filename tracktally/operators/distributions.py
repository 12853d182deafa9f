"""Exact distribution statistics for features and scores, on tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.ordering import with_running_totals
from tracktally.distributed.quantiles import exact_quantiles
from tracktally.functions.numbers import snap_columns_to_zero
from tracktally.schemas import BOOLEAN, FEATURES, INT, STRING, build_schema
from tracktally.sources.tables import from_records
from tracktally.storage.scratch import materialize

_LABELS = (True, False)

# Values are rounded to this many decimal places before computing the drift statistic.
_DRIFT_DECIMALS = 6


def profile_features(features: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact median per feature and label."""
    df = materialize(features.select("ground_truth", *FEATURES))
    medians = exact_quantiles(
        df, ["ground_truth"], FEATURES, [0.5], max_groups=len(_LABELS)
    )
    medians = _unpivot_features(
        medians, "{}_quantiles[0]", "median_value", "ground_truth"
    )
    stat_cols = ("mean_value", "std_value", "min_value", "median_value", "max_value")
    return (
        _unpivot_features(df, "{}", "value", "ground_truth")
        .groupBy("feature_no", "ground_truth")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_samp(value) AS std_value"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
        .join(medians, ["feature_no", "ground_truth"])
        .withColumn("feature", F.get(F.lit(list(FEATURES)), "feature_no"))
        .withColumns(snap_columns_to_zero(*stat_cols))
        .select("feature", "ground_truth", "n_rows", *stat_cols)
    )


def feature_drift(history: DataFrame, pending: DataFrame) -> DataFrame:
    """Compute the mean shift and exact Kolmogorov-Smirnov distance per feature and label."""
    group_cols = ["feature_no", "ground_truth"]
    combined = history.withColumn("is_pending", F.lit(False)).unionByName(
        pending.withColumn("is_pending", F.lit(True))
    )
    df = materialize(combined.select("ground_truth", "is_pending", *FEATURES))
    unpivoted = _unpivot_features(df, "{}", "value", "ground_truth", "is_pending")
    count_aggs = [
        F.expr("count_if(NOT is_pending) AS n_history"),
        F.expr("count_if(is_pending) AS n_pending"),
    ]
    mean_shifts = unpivoted.groupBy(*group_cols).agg(
        *count_aggs,
        F.expr(
            "avg(if(is_pending, value, null)) - avg(if(is_pending, null, value)) AS mean_shift"
        ),
    )
    value_bin = F.expr(f"rint(value * 1e{_DRIFT_DECIMALS}) AS step")
    histogram = unpivoted.groupBy(*group_cols, value_bin).agg(*count_aggs)
    cdf_diff = F.expr(
        "try_divide(n_history_so_far, n_history_in_all)"
        " - try_divide(n_pending_so_far, n_pending_in_all)"
    )
    ks_distances = (
        with_running_totals(histogram, group_cols, ["step"], ["n_history", "n_pending"])
        .groupBy(*group_cols)
        .agg(F.max(F.abs(cdf_diff)).alias("ks_distance"))
    )
    all_groups = from_records(
        df.sparkSession,
        (
            {"feature_no": feature_no, "feature": name, "ground_truth": label}
            for feature_no, name in enumerate(FEATURES)
            for label in _LABELS
        ),
        build_schema(feature_no=INT, feature=STRING, ground_truth=BOOLEAN),
    )
    return (
        all_groups.join(mean_shifts, group_cols, "left")
        .join(ks_distances, group_cols, "left")
        .fillna(0, ["n_history", "n_pending"])
        .withColumns(snap_columns_to_zero("mean_shift", "ks_distance"))
        .select(
            "feature",
            "ground_truth",
            "n_history",
            "n_pending",
            "mean_shift",
            "ks_distance",
        )
    )


def compute_detection_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix, Brier score and exact ROC AUC of scored detections.

    The AUC is derived by counting the negatives ranked below the positives at each distinct
    score, which avoids generating all positive-negative pairs.
    """
    score_counts = predictions.groupBy(*group_cols, "p_true", "y_pred").agg(
        F.expr("count_if(y) AS n_true"), F.expr("count_if(NOT y) AS n_false")
    )
    squared_error = "n_true * pow(1 - p_true, 2) + n_false * pow(p_true, 2)"
    concordant_pairs = "n_true * (n_false_so_far - n_false / 2)"
    return (
        with_running_totals(score_counts, group_cols, ["p_true"], ["n_false"])
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(if(y_pred, n_true, 0)) AS hits"),
            F.expr("sum(if(y_pred, 0, n_true)) AS misses"),
            F.expr("sum(if(y_pred, n_false, 0)) AS false_alarms"),
            F.expr("sum(if(y_pred, 0, n_false)) AS rejections"),
            F.expr(f"sum({squared_error}) / sum(n_true + n_false) AS brier"),
            F.expr(
                f"try_divide(sum({concordant_pairs}), double(sum(n_true)) * sum(n_false)) AS roc_auc"
            ),
        )
    )


def _unpivot_features(
    df: DataFrame, expr_template: str, value_col: str, *id_cols: str
) -> DataFrame:
    value_exprs = ", ".join(expr_template.format(name) for name in FEATURES)
    return df.selectExpr(
        *id_cols, f"posexplode(array({value_exprs})) AS (feature_no, {value_col})"
    )
