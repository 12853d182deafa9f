"""Apply the classifier to recordings to count real objects and remove false tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.functions.errors import percent_error
from tracktally.functions.labels import is_counted, normalize_label
from tracktally.functions.numbers import finite_or_null, snap_columns_to_zero
from tracktally.operators.features import filter_counted, prepare_features, with_name
from tracktally.operators.forest import Forest, score
from tracktally.operators.votes import count_objects, vote_objects
from tracktally.schemas import (
    BIGINT,
    OBJECT_KEY,
    ROW_KEY,
    TRACK_KEY,
    TRACKER_LINE_SCHEMA,
)
from tracktally.storage.registry import ModelRegistry
from tracktally.storage.scratch import materialize
from tracktally.storage.table import save


def classify_objects(detections: DataFrame, forest: Forest | None) -> DataFrame:
    """Return a majority-vote prediction for each object with a complete, counted detection."""
    return vote_objects(score(prepare_features(detections), forest))


def count_real_objects(detections: DataFrame, forest: Forest | None) -> DataFrame:
    """Count real, false and unscored objects per recording name. Does not require labels."""
    tracks = detections.groupBy(*TRACK_KEY).agg(F.max(is_counted()).alias("counted"))
    tracker_counts = (
        with_name(tracks)
        .groupBy("name")
        .agg(
            F.expr("count(DISTINCT source_file) AS n_files"),
            F.expr("count(DISTINCT if(counted, object_id, null)) AS n_tracked"),
        )
    )
    model_counts = (
        classify_objects(detections, forest)
        .groupBy("name")
        .agg(
            F.expr("count_if(y_pred = 1) AS n_real"),
            F.expr("count_if(y_pred = 0) AS n_false"),
        )
    )
    counts = tracker_counts.join(model_counts, "name", "left").fillna(0)
    return counts.withColumn("n_unscored", F.expr("n_tracked - n_real - n_false"))


def write_counts(
    detections: DataFrame, registry: ModelRegistry, path: str
) -> DataFrame:
    """Write the production model's `count_real_objects` output, tagged with `model_version`."""
    version, forest = registry.production()
    counts = count_real_objects(detections, forest)
    return save(counts.withColumn("model_version", F.lit(version).cast(BIGINT)), path)


def remove_false_tracks(detections: DataFrame, forest: Forest | None) -> DataFrame:
    """Drop all rows of rejected objects, and set `verdict` to 'real' or 'unscored' on the rest."""
    predictions = materialize(
        classify_objects(detections, forest).select(*OBJECT_KEY, "y_pred")
    )
    return (
        join_lookup_table(with_name(detections), predictions, OBJECT_KEY)
        .filter("y_pred IS DISTINCT FROM 0")
        .selectExpr(
            *ROW_KEY,
            "if(y_pred = 1, 'real', 'unscored') AS verdict",
            *TRACKER_LINE_SCHEMA.names
        )
    )


def compute_gain_over_tracker(
    detections: DataFrame, forest: Forest | None
) -> DataFrame:
    """Compute the raw tracker and model count errors, and their difference, per recording name.

    The ground truth includes every counted object, so objects dropped during feature preparation
    count against the model.
    """
    tracker_counts = (
        with_name(filter_counted(detections.filter("object_id IS NOT NULL")))
        .groupBy(*OBJECT_KEY)
        .agg(F.avg(normalize_label().cast("int")).alias("truth"))
        .groupBy("name")
        .agg(F.expr("sum(truth) AS true_count"), F.expr("count(*) AS tracker_count"))
    )
    model_counts = count_objects(classify_objects(detections, forest))
    return (
        tracker_counts.join(
            model_counts.selectExpr("name", "bigint(y_pred) AS model_count"),
            "name",
            "left",
        )
        .fillna(0, ["model_count"])
        .withColumn("tracker_error", percent_error("true_count", "tracker_count"))
        .withColumn("model_error", percent_error("true_count", "model_count"))
        .withColumn("gain", finite_or_null("tracker_error - model_error"))
        .withColumns(snap_columns_to_zero("gain"))
    )
