"""Queries for feature preparation, scaling and distribution profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.distributed.layout import apply_by_recording
from tracktally.distributed.quantiles import approx_quantiles
from tracktally.functions.labels import is_known_label, normalize_label
from tracktally.functions.numbers import snap_columns_to_zero
from tracktally.operators import audits, balance, distributions, features, scaling
from tracktally.plans import training
from tracktally.plans.feature_table import FeatureTable
from tracktally.queries import inputs
from tracktally.schemas import FEATURES, MEASUREMENTS, RECORDING_KEY, ROW_KEY
from tracktally.storage.scratch import new_output_path
from tracktally.storage.table import save


def counted_labelled_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending detections accepted by the counter, with labels normalized to booleans."""
    return features.filter_counted(inputs.pending(spark, data_dir)).select(
        *ROW_KEY,
        "object_id",
        normalize_label().alias("ground_truth"),
        is_known_label().alias("label_known"),
    )


def unscaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled features of every counted detection."""
    return (
        features.compute_unscaled_features(inputs.history(spark, data_dir))
        .withColumn("complete", features.is_complete())
        .withColumns(snap_columns_to_zero(*FEATURES))
    )


def prepare_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the twelve scaled features for the archived detections and write them to a table."""
    return save(
        inputs.load_history_features(spark, data_dir),
        output or new_output_path(spark, "features"),
    )


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert pending recordings into the feature table, initializing it from history if needed."""
    table = FeatureTable(spark, output or new_output_path(spark, "features"))
    if not table.exists():
        table.refresh(inputs.history(spark, data_dir), "history")
    table.refresh(inputs.pending(spark, data_dir), "pending")
    return table.read()


def approx_prepare_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return features scaled with approximate quartiles, and write those quartiles to a table."""
    history = inputs.history(spark, data_dir)
    scaled_features, quartiles = features.compute_approx_features(history)
    save(quartiles, output or new_output_path(spark, "quartiles"))
    return scaled_features


def scaler_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the robust scaler's centre and scale for each recording and feature."""
    parameters = features.scaler_parameters(inputs.history(spark, data_dir))
    return parameters.withColumns(snap_columns_to_zero("q25", "q50", "q75"))


def robust_scale_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the raw measurements of all rows by their recording's median and interquartile range."""
    measurements = inputs.history(spark, data_dir).select(*ROW_KEY, *MEASUREMENTS)
    return apply_by_recording(
        features.nullify_non_finite(measurements),
        lambda df, layout: scaling.robust_scale(df, MEASUREMENTS, layout),
    )


def approx_recording_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each recording's counted measurements in a single pass."""
    counted_detections = features.filter_counted(inputs.history(spark, data_dir))
    quartiles = approx_quantiles(
        features.nullify_non_finite(counted_detections), RECORDING_KEY, MEASUREMENTS
    )
    unpivoted = scaling.unpivot_quartiles(quartiles, MEASUREMENTS, "measurement")
    return unpivoted.filter(F.col("n_values") > 0).drop("divisor")


def row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and tracks dropped from each recording during feature preparation."""
    return audits.row_attrition(inputs.history(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and balancing weight of each class."""
    return balance.summarize_classes(inputs.load_history_features(spark, data_dir))


def balance_classes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the class-balanced feature table and return each row's sample count."""
    balanced_features = training.balance(inputs.load_history_features(spark, data_dir))
    save(
        balance.repeat_rows(balanced_features),
        output or new_output_path(spark, "balanced-features"),
    )
    return balanced_features.select(*ROW_KEY, "ground_truth", "copies")


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's distribution separately for real and false detections."""
    return distributions.profile_features(inputs.load_history_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-class feature drift between archived and pending recordings."""
    history = inputs.load_history_features(spark, data_dir)
    return distributions.feature_drift(
        history, inputs.load_pending_features(spark, data_dir)
    )
