"""Compute the twelve model features from raw detections.

Step order affects the result. Direction and track statistics use all rows, while appearance gaps
and scaling use only counted rows. Incomplete rows contribute to the scaler parameters and are
dropped last. Files are independent of each other, so recordings can be processed in batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.distributed.layout import Layout, apply_by_recording
from tracktally.distributed.quantiles import approx_quantiles
from tracktally.functions.files import recording_name
from tracktally.functions.labels import is_counted, normalize_label
from tracktally.functions.numbers import finite_or_null
from tracktally.operators import scaling, tracks
from tracktally.schemas import (
    DETECTIONS_SCHEMA,
    FEATURE_ROWS_SCHEMA,
    FEATURES,
    MEASUREMENTS,
    RECORDING_KEY,
    conform_to_schema,
)
from tracktally.storage.scratch import materialize


def prepare_features(detections: DataFrame) -> DataFrame:
    """Return the scaled features and label of every counted, complete detection."""

    def extract_and_scale(df: DataFrame, layout: Layout) -> DataFrame:
        with_params = scaling.with_scaler_params(
            _extract_features(df, layout), FEATURES, layout
        )
        return scaling.apply_scaler_params(drop_incomplete(with_params), FEATURES)

    return apply_by_recording(
        conform_to_schema(detections, DETECTIONS_SCHEMA, "detections"),
        extract_and_scale,
    )


def compute_unscaled_features(detections: DataFrame) -> DataFrame:
    """Return the unscaled features of every counted detection, with nulls for missing values."""
    return apply_by_recording(
        conform_to_schema(detections, DETECTIONS_SCHEMA, "detections"),
        _extract_features,
    )


def scaler_parameters(detections: DataFrame) -> DataFrame:
    """Return the quartiles and divisor used to scale each feature in each recording."""
    quartiles = apply_by_recording(
        conform_to_schema(detections, DETECTIONS_SCHEMA, "detections"),
        lambda df, layout: layout.quartiles(_extract_features(df, layout), FEATURES),
    )
    return scaling.unpivot_quartiles(quartiles, FEATURES, "feature")


def compute_approx_features(detections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like `prepare_features`, but use approximate quartiles and return (features, quartiles)."""
    unscaled = materialize(compute_unscaled_features(detections))
    quartiles = materialize(approx_quantiles(unscaled, RECORDING_KEY, FEATURES))
    scaler_params = scaling.derive_scaler_params(quartiles, FEATURES)
    complete = join_lookup_table(
        drop_incomplete(unscaled), scaler_params, RECORDING_KEY
    )
    features = scaling.apply_scaler_params(complete, FEATURES).select(
        *FEATURE_ROWS_SCHEMA.names
    )
    return features, scaling.unpivot_quartiles(quartiles, FEATURES, "feature")


def filter_counted(detections: DataFrame) -> DataFrame:
    """Keep the rows accepted by the upstream counter and drop the `counted` flag."""
    return detections.filter(is_counted()).drop("counted")


def nullify_non_finite(
    df: DataFrame, columns: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def with_name(df: DataFrame) -> DataFrame:
    """Add the recording `name`, the grouping key for object counts."""
    return df.withColumn("name", recording_name())


def is_complete() -> Column:
    """Return whether all twelve features are non-null. Always false for a track's first row."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with null features, which the model cannot score."""
    return df.filter(is_complete())


def _extract_features(detections: DataFrame, layout: Layout) -> DataFrame:
    def add_cross_track_features(stats: DataFrame, track_layout: Layout) -> DataFrame:
        with_gaps = tracks.with_appearance_gap(
            stats.filter("has_counted_row"), track_layout
        )
        return tracks.speed_adjusted_span(with_gaps, track_layout)

    labelled = detections.withColumn("ground_truth", normalize_label())
    velocities = tracks.normalize_direction(
        tracks.with_velocity(nullify_non_finite(labelled), layout), layout
    )
    counted = filter_counted(
        tracks.with_track_stats(velocities, layout, then=add_cross_track_features)
    )
    # The `frames` feature is the track's span; it overwrites the row's frame number.
    double_casts = {
        "frames": F.expr("double(span)"),
        "dist_between_apps": F.expr("double(dist_between_apps)"),
    }
    return (
        with_name(counted).withColumns(double_casts).select(*FEATURE_ROWS_SCHEMA.names)
    )
