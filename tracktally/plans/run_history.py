"""Analyses of the per-detection predictions logged by previous runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.functions.errors import RANKING_DECIMALS, beats_champion
from tracktally.functions.numbers import finite_or_null, snap_columns_to_zero
from tracktally.operators.bootstrap import bootstrap_mean
from tracktally.operators.votes import (
    with_count_error,
    count_objects,
    build_count_report,
    summarize_errors,
    flag_degraded,
    count_votes,
    with_majority_vote,
    vote_objects,
    with_outcome,
)
from tracktally.schemas import OBJECT_KEY, RUN_MODEL_KEY, TRACKING_RUNS_SCHEMA
from tracktally.settings import Policy
from tracktally.storage.table import Table


def log_reports(predictions: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Upsert each run's count report by `run_id` and return the full table."""
    run_metadata = runs.select("run_id", "run_kind", "run_status")
    reports = join_lookup_table(
        build_count_report(predictions, RUN_MODEL_KEY), run_metadata, ["run_id"]
    ).select(
        *RUN_MODEL_KEY, "name", "run_kind", "run_status", "y", "y_pred", "diff", "error"
    )
    table = Table(predictions.sparkSession, path, reports.schema, ["run_id"])
    table.merge(reports)
    return table.read()


def summarize_runs(
    predictions: DataFrame, max_error: float = Policy.max_error
) -> DataFrame:
    """Summarize errors per run and model, flagging those degraded enough to need retraining."""
    return flag_degraded(
        summarize_errors(build_count_report(predictions, RUN_MODEL_KEY), RUN_MODEL_KEY),
        max_error,
    )


def find_worst_recordings(predictions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` recordings with the highest error per run and model, ranked in `place`."""
    # Spark applies the top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy(*RUN_MODEL_KEY).orderBy(
        F.round("error", RANKING_DECIMALS).desc(), "name"
    )
    return (
        build_count_report(predictions, RUN_MODEL_KEY)
        .filter("error IS NOT NULL")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*RUN_MODEL_KEY, "place", "name", "y", "y_pred", "error")
    )


def compute_confusion_counts(predictions: DataFrame) -> DataFrame:
    """Compute object-level confusion counts, precision and recall per run, model and recording.

    `cancelled` counts the pairs of false negatives and false positives that offset each other.
    """
    return (
        with_outcome(vote_objects(predictions, RUN_MODEL_KEY))
        .groupBy(*RUN_MODEL_KEY, "name")
        .agg(
            F.expr("count_if(is_real AND y_pred = 1) AS hits"),
            F.expr("count_if(is_miss) AS misses"),
            F.expr("count_if(is_false_alarm) AS false_alarms"),
            F.expr("count_if(NOT is_real AND y_pred = 0) AS rejections"),
        )
        .selectExpr(
            "*",
            "least(misses, false_alarms) AS cancelled",
            "try_divide(hits, hits + false_alarms) AS object_precision",
            "try_divide(hits, hits + misses) AS object_recall",
        )
    )


def find_always_misclassified(predictions: DataFrame) -> DataFrame:
    """Return objects that were scored by at least two models and misclassified every time."""
    return (
        with_outcome(vote_objects(predictions, RUN_MODEL_KEY))
        .groupBy(*OBJECT_KEY)
        .agg(
            F.expr("count(DISTINCT run_id) AS n_runs"),
            F.expr("count(DISTINCT model_version) AS n_models"),
            F.expr("count_if(is_miss) AS n_misses"),
            F.expr("count_if(is_false_alarm) AS n_false_alarms"),
            F.expr("every(is_miss OR is_false_alarm) AS always_wrong"),
        )
        .filter("always_wrong AND n_models >= 2")
        .drop("always_wrong")
    )


def sweep_vote_thresholds(
    predictions: DataFrame, threshold_pcts: Sequence[int] = range(10, 100, 10)
) -> DataFrame:
    """Compute each run's mean error when an object's vote share must exceed `threshold_pct`."""
    group_cols = [*RUN_MODEL_KEY, "threshold_pct"]
    votes = (
        vote_objects(predictions, RUN_MODEL_KEY)
        .withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
        .withColumn("y_pred", F.expr("int(100 * n_pred > threshold_pct * n_rows)"))
    )
    n_accepted = F.expr("bigint(sum(y_pred)) AS n_accepted")
    summary = summarize_errors(
        with_count_error(count_objects(votes, group_cols)),
        group_cols,
        also=[n_accepted],
    )
    return summary.select(*group_cols, "n_accepted", "mean_error")


def compute_error_trend(
    predictions: DataFrame, runs: DataFrame, max_error: float = Policy.max_error
) -> DataFrame:
    """Return each finished monitoring run's error, run-over-run change and degraded streak length."""
    monitoring_runs = runs.filter(
        "run_kind = 'monitoring' AND run_status = 'finished'"
    ).select(
        *TRACKING_RUNS_SCHEMA.names, F.col("production_version").alias("model_version")
    )
    run_predictions = join_lookup_table(
        predictions, monitoring_runs.select(*RUN_MODEL_KEY), RUN_MODEL_KEY, "semi"
    )
    group_cols = ["run_id"]
    count_aggs = [F.sum(column).alias(column) for column in ("n_rows", "n_hits")]
    votes = with_majority_vote(
        count_votes(
            run_predictions,
            group_cols,
            also=[F.expr("count_if(y AND y_pred) AS n_hits")],
        )
    )
    errors = summarize_errors(
        with_count_error(count_objects(votes, group_cols, count_aggs)),
        group_cols,
        count_aggs,
    )
    # The window only processes one row per run, regardless of how many predictions were logged.
    run_window = Window.partitionBy("run_kind").orderBy("started_at", "run_id")
    trend = flag_degraded(
        monitoring_runs.join(errors, "run_id", "left"), max_error
    ).withColumns(
        {
            "run_no": F.row_number().over(run_window),
            "error_before": F.lag("mean_error").over(run_window),
            "version_before": F.lag("production_version").over(run_window),
        }
    )
    streak_boundary = F.expr("""
        CASE WHEN NOT degraded THEN run_no
             WHEN production_version IS DISTINCT FROM version_before THEN run_no - 1 END
        """)
    streak = F.col("run_no") - F.max(streak_boundary).over(run_window)
    return trend.select(
        "run_id",
        "production_version",
        *(
            F.coalesce(column, F.lit(0)).alias(column)
            for column in ("n_rows", "n_hits")
        ),
        "mean_error",
        "degraded",
        finite_or_null("mean_error - error_before").alias("error_change"),
        streak.cast("long").alias("degraded_streak"),
    ).withColumns(snap_columns_to_zero("mean_error", "error_change"))


def audit_promotions(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Recompute both models' mean errors and the promotion decision for each retraining run."""
    report = build_count_report(
        _get_retraining_predictions(predictions, runs), ["run_id", "role"]
    )
    errors = report.groupBy("run_id").agg(
        F.expr("avg(if(role = 'champion', error, null)) AS champion_error"),
        F.expr("avg(if(role = 'challenger', error, null)) AS challenger_error"),
    )
    return (
        _get_retraining_runs(runs)
        .join(errors, "run_id", "left")
        .withColumn("promote", beats_champion("challenger_error", "champion_error"))
    )


def find_model_disagreements(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return objects where a run's champion and challenger disagree, and which one is correct."""
    votes = with_outcome(
        vote_objects(_get_retraining_predictions(predictions, runs), ["run_id", "role"])
    )
    return (
        votes.groupBy("run_id", *OBJECT_KEY)
        .agg(
            F.expr("max(if(role = 'champion', y, null)) AS y"),
            F.expr("max(if(role = 'champion', y_pred, null)) AS champion_vote"),
            F.expr("max(if(role = 'challenger', y_pred, null)) AS challenger_vote"),
            F.expr(
                "any(role = 'champion' AND (is_miss OR is_false_alarm)) AS challenger_right"
            ),
        )
        .filter("champion_vote <> challenger_vote")
    )


def bootstrap_challenger_gain(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate the challenger's mean error reduction per recording for each retraining run.

    The result includes a 95% bootstrap confidence interval.
    """
    gains = (
        build_count_report(
            _get_retraining_predictions(predictions, runs), ["run_id", "role"]
        )
        .withColumn("error", finite_or_null("error"))
        .groupBy("run_id", "name")
        .agg(
            F.expr("max(if(role = 'champion', error, null)) AS champion_error"),
            F.expr("max(if(role = 'challenger', error, null)) AS challenger_error"),
        )
        .withColumn("gain", F.expr("champion_error - challenger_error"))
        .filter("gain IS NOT NULL")
    )
    return bootstrap_mean(gains, ["run_id"], ["name"], "gain").selectExpr(
        "run_id",
        "n AS n_names",
        "mean AS mean_gain",
        "std_error",
        "low AS gain_low",
        "high AS gain_high",
    )


def estimate_coverage(
    predictions: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Return each run's row count and HyperLogLog estimates of its distinct names and objects."""
    return predictions.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("name", relative_error).alias("n_names"),
        F.approx_count_distinct(F.xxhash64(*OBJECT_KEY), relative_error).alias(
            "n_objects"
        ),
    )


def _get_retraining_runs(runs: DataFrame) -> DataFrame:
    retraining_runs = runs.filter("run_kind = 'retraining'")
    return retraining_runs.select("run_id", "production_version", "challenger_version")


def _get_retraining_predictions(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return predictions from retraining runs, with one row per `role` the model had in the run."""
    unpivot_roles = """
        stack(2, 'champion', production_version, 'challenger', challenger_version)
        AS (role, version_in_role)
    """
    return (
        join_lookup_table(predictions, _get_retraining_runs(runs), ["run_id"], "inner")
        .selectExpr(*predictions.columns, unpivot_roles)
        .filter("model_version = version_in_role")
    )
