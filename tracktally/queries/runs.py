"""Queries over the predictions logged by previous runs.

`data_dir` is either a directory of input tables or a store. For a store, its run log is read.
"""

from pyspark.sql import DataFrame, SparkSession

from tracktally.operators import votes
from tracktally.plans import run_history
from tracktally.schemas import OBJECT_KEY, RUN_MODEL_KEY
from tracktally.sources.tables import read_table
from tracktally.storage.scratch import new_output_path
from tracktally.storage.store import Store


def vote_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the logged predictions by majority vote per run, model and object."""
    object_votes = votes.vote_objects(_predictions(spark, data_dir), RUN_MODEL_KEY)
    return object_votes.select(
        *RUN_MODEL_KEY, *OBJECT_KEY, "n_rows", "y", "share_pred", "y_pred"
    )


def log_run_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each run's count report into a table; logging a run again replaces only its rows."""
    path = output or new_output_path(spark, "run-reports")
    return run_history.log_reports(
        _predictions(spark, data_dir), _runs(spark, data_dir), path
    )


def run_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count error per run and model, and flag degraded results."""
    return run_history.summarize_runs(_predictions(spark, data_dir))


def worst_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five recordings with the largest count error per run and model."""
    return run_history.find_worst_recordings(_predictions(spark, data_dir))


def misses_and_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts per recording, including false negatives offset by false positives."""
    return run_history.compute_confusion_counts(_predictions(spark, data_dir))


def persistently_wrong_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects misclassified by every model in every run; they may be mislabelled."""
    return run_history.find_always_misclassified(_predictions(spark, data_dir))


def vote_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's count error across a range of vote thresholds."""
    return run_history.sweep_vote_thresholds(_predictions(spark, data_dir))


def approx_run_object_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct recordings and objects in each run."""
    return run_history.estimate_coverage(_predictions(spark, data_dir))


def monitoring_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's error trend across consecutive monitoring runs."""
    trend = run_history.compute_error_trend(
        _predictions(spark, data_dir), _runs(spark, data_dir)
    )
    return trend.drop("n_rows", "n_hits")


def compare_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the challenger had a lower error than the champion in each retraining run."""
    return run_history.audit_promotions(
        _predictions(spark, data_dir), _runs(spark, data_dir)
    )


def model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects on which the champion and challenger disagreed, and which was correct."""
    return run_history.find_model_disagreements(
        _predictions(spark, data_dir), _runs(spark, data_dir)
    )


def promotion_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap over recordings to test whether the challenger's improvement is significant."""
    return run_history.bootstrap_challenger_gain(
        _predictions(spark, data_dir), _runs(spark, data_dir)
    )


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    log = Store(spark, data_dir).run_log
    return (
        log.predictions()
        if log.exists()
        else read_table(spark, data_dir, "run_predictions")
    )


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    log = Store(spark, data_dir).run_log
    return log.runs() if log.exists() else read_table(spark, data_dir, "tracking_runs")
