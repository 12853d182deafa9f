"""Queries that score detections with registered models and evaluate their count error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.operators import distributions, votes
from tracktally.operators.forest import score
from tracktally.plans import counting, diagnostics, evaluation
from tracktally.queries import inputs
from tracktally.schemas import BIGINT, OBJECT_KEY, ROW_KEY
from tracktally.sources.csv_export import export_recordings
from tracktally.sources.csv_files import load_uploads
from tracktally.sources.tables import read_table
from tracktally.storage.registry import ModelRegistry
from tracktally.storage.scratch import new_output_path
from tracktally.storage.table import save


def score_detections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the archived detections with the production model and save the predictions."""
    version, forest = ModelRegistry.open(spark, data_dir).production()
    predictions = (
        score(inputs.load_history_features(spark, data_dir), forest)
        .withColumn("model_version", F.lit(version).cast(BIGINT))
        .select(*ROW_KEY, *OBJECT_KEY, "model_version", "y", "p_true", "y_pred")
    )
    return save(predictions, output or new_output_path(spark, "predictions"))


def count_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the production model's count error for each archived recording."""
    return votes.build_count_report(_score_history(spark, data_dir)).drop("n_objects")


def balanced_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count error on class-balanced rows, as used in the retraining decision."""
    return evaluation.build_balanced_report(_score_history(spark, data_dir))


def evaluate_folder_newest_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the uploaded CSV files, score them with the latest model and return a count report."""
    result = evaluation.evaluate_files(
        load_uploads(read_table(spark, data_dir, "csv_uploads")),
        ModelRegistry.open(spark, data_dir),
        output or new_output_path(spark, "evaluation"),
    )
    return result.report.select(
        "name", "model_version", "y", "y_pred", "diff", "error", "balanced_error"
    )


def count_objects_per_recording(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the count of objects classified as real per pending recording, with the model version."""
    registry = ModelRegistry.open(spark, data_dir)
    pending = inputs.pending(spark, data_dir)
    counts = counting.write_counts(
        pending, registry, output or new_output_path(spark, "counts")
    )
    return counts.drop("model_version")


def remove_false_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop tracks classified as false from the pending recordings and export the rest as CSV."""
    output = output or new_output_path(spark, "cleaned")
    pending = inputs.pending(spark, data_dir)
    cleaned = counting.remove_false_tracks(
        pending, inputs.load_production_model(spark, data_dir)
    )
    cleaned = save(cleaned, f"{output}/detections")
    export_recordings(cleaned, f"{output}/csv")
    return cleaned


def classifier_gain_over_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw tracker count and the production model's count against the ground truth."""
    history = inputs.history(spark, data_dir)
    return counting.compute_gain_over_tracker(
        history, inputs.load_production_model(spark, data_dir)
    )


def detection_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's detection-level metrics on archived and pending recordings."""
    history = inputs.load_history_features(spark, data_dir).withColumn(
        "folder", F.lit("history")
    )
    pending = inputs.load_pending_features(spark, data_dir).withColumn(
        "folder", F.lit("pending")
    )
    predictions = score(
        history.unionByName(pending), inputs.load_production_model(spark, data_dir)
    )
    return distributions.compute_detection_metrics(predictions, ["folder"])


def error_by_track_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's misclassification rate by track length."""
    return diagnostics.compute_error_by_length(
        votes.vote_objects(_score_history(spark, data_dir))
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every registered model by its count error on the pending recordings."""
    registry = ModelRegistry.open(spark, data_dir)
    return diagnostics.build_leaderboard(
        inputs.load_pending_features(spark, data_dir), registry
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest forest's count error by number of trees to show where it converges."""
    registry = ModelRegistry.open(spark, data_dir)
    forest = (
        registry.load(registry.newest_version()) if registry.version_numbers() else None
    )
    return diagnostics.compute_size_curve(
        inputs.load_pending_features(spark, data_dir), forest
    )


def feature_ablation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance to the production model's counts by ablation."""
    features = inputs.load_pending_features(spark, data_dir)
    return diagnostics.compute_ablation_importance(
        features, inputs.load_production_model(spark, data_dir)
    )


def uncertain_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending objects with a narrow vote margin as candidates for manual review."""
    return diagnostics.find_close_votes(_score_pending(spark, data_dir))


def explain_object_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the production model's score for each pending object."""
    features = inputs.load_pending_features(spark, data_dir)
    return diagnostics.explain_votes(
        features, inputs.load_production_model(spark, data_dir)
    )


def error_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's error by file arrival day to identify when drift began."""
    listing = read_table(spark, data_dir, "folder_listing")
    return diagnostics.compute_error_by_arrival_day(
        _score_pending(spark, data_dir), listing
    )


def balanced_error_by_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the monitoring decision with different seeds to check its sensitivity to sampling."""
    return diagnostics.compute_error_by_seed(_score_pending(spark, data_dir))


def _score_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(
        inputs.load_pending_features(spark, data_dir),
        inputs.load_production_model(spark, data_dir),
    )


def _score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(
        inputs.load_history_features(spark, data_dir),
        inputs.load_production_model(spark, data_dir),
    )
