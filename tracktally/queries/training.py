"""Random forest training and evaluation on held-out recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.operators.forest import score
from tracktally.operators.votes import (
    build_count_report,
    summarize_errors,
    vote_objects,
)
from tracktally.plans import training, validation
from tracktally.queries import inputs
from tracktally.schemas import BIGINT, OBJECT_KEY, ROW_KEY
from tracktally.settings import ForestSettings
from tracktally.sources.tables import read_tables
from tracktally.storage.registry import ModelRegistry, save_model
from tracktally.storage.scratch import new_output_path
from tracktally.storage.store import Store
from tracktally.storage.table import save


def train_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the full forest on historical data, and report its in-sample count error."""
    history = inputs.history(spark, data_dir)
    result = training.train_classifier(
        history, output or new_output_path(spark, "training")
    )
    return result.evaluation.report


def retrain_and_register(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    job_id: str = "retraining",
) -> DataFrame:
    """Train on historical and pending data, register the model and return object predictions."""
    initial_tables = read_tables(spark, data_dir, "model_versions")
    store = Store(spark, output or new_output_path(spark, "retraining"), initial_tables)
    train_df = training.balance(inputs.load_corpus_features(spark, data_dir))
    run = training.start_retraining(store, job_id)
    run, evaluation = training.register_challenger(store, run, train_df)
    store.run_log.finish(run)
    return (
        vote_objects(evaluation.predictions)
        .withColumn("model_version", F.lit(run.challenger_version).cast(BIGINT))
        .select(*OBJECT_KEY, "model_version", "n_rows", "y", "share_pred", "y_pred")
    )


def train_weighted_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ForestSettings = validation.TRIAL_FOREST_SETTINGS,
) -> DataFrame:
    """Train and save a forest with class weights instead of resampling; score the training set."""
    features = inputs.load_history_features(spark, data_dir)
    forest, train_df = training.train_with_class_weights(features, settings)
    save_model(forest, output or new_output_path(spark, "weighted-model"))
    return score(train_df, forest).select(*ROW_KEY, "y", "weight", "p_true", "y_pred")


def holdout_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on historical data and score pending rows; save predictions, report and summary."""
    output = output or new_output_path(spark, "holdout")
    scored_df = validation.predict_holdout(
        *inputs.read_history_and_pending(spark, data_dir)
    )
    predictions = save(scored_df, f"{output}/predictions")
    report = save(build_count_report(predictions), f"{output}/report")
    save(summarize_errors(report), f"{output}/summary")
    return predictions


def fair_holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a new challenger with the production model on the challenger's holdout set."""
    champion = ModelRegistry.open(spark, data_dir).load_production()
    return validation.compare_on_holdout(
        *inputs.read_history_and_pending(spark, data_dir), champion
    )


def cross_validate_by_recording(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the count error by five-fold cross-validation and save each fold's mean error."""
    output = output or new_output_path(spark, "cross-validation")
    features = inputs.load_history_features(spark, data_dir)
    report = save(validation.cross_validate(features), f"{output}/report")
    save(summarize_errors(report, ["fold"]), f"{output}/summary")
    return report.select("name", "fold", "n_objects", "y", "y_pred", "error")


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ForestSettings = validation.TRIAL_FOREST_SETTINGS,
) -> DataFrame:
    """Tune `max_depth` with pending recordings as the validation set, and save the best model."""
    history, pending = inputs.read_history_and_pending(spark, data_dir)
    forest, report = validation.tune_depth(history, pending, settings=settings)
    save_model(forest, output or new_output_path(spark, "tuned-model"))
    return report.select(
        "max_depth", "name", "y", "y_pred", "error", "mean_error", "chosen"
    )
