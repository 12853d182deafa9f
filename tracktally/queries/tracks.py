"""Motion statistics, shape statistics and data quality checks for historical tracks."""

from pyspark.sql import DataFrame, SparkSession

from tracktally.distributed.layout import Layout, apply_by_recording
from tracktally.functions.numbers import snap_columns_to_zero
from tracktally.operators import audits, tracks
from tracktally.queries import inputs
from tracktally.schemas import ROW_KEY, TRACK_KEY
from tracktally.storage.scratch import materialize


def track_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detection's horizontal velocity since the previous detection in its track."""
    positions = inputs.history(spark, data_dir).select(
        *ROW_KEY, "object_id", "centroids_x", "frames"
    )
    return apply_by_recording(positions, tracks.with_velocity).select(
        *ROW_KEY, "object_id", "velocity"
    )


def recording_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each recording's direction of motion and whether its velocities are negated."""
    return tracks.summarize_direction(track_velocity(spark, data_dir))


def track_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's first frame, frame span, mean velocity and area standard deviation."""
    metric_cols = ("mean_velocity_fps", "std_area", "adj_std_area")
    return (
        apply_by_recording(_read_track_rows(spark, data_dir), _compute_track_stats)
        .select(*TRACK_KEY, "n_rows", "first_frame", "span", *metric_cols)
        .withColumns(snap_columns_to_zero(*metric_cols))
    )


def appearance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frame gap between the first appearances of consecutive counted tracks."""
    track_starts = materialize(
        tracks.get_counted_track_starts(inputs.history(spark, data_dir))
    )
    gaps = apply_by_recording(
        track_starts, tracks.with_appearance_gap, position="object_id"
    )
    return gaps.select(
        *TRACK_KEY, "first_frame", "previous_object_id", "dist_between_apps"
    )


def speed_adjusted_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each counted track's span by its speed, min-max scaled within its recording."""

    def compute_adjusted_spans(df: DataFrame, layout: Layout) -> DataFrame:
        counted_tracks = layout.reusable(
            _compute_track_stats(df, layout).filter("has_counted_row")
        )
        return tracks.speed_adjusted_span(counted_tracks, layout)

    metric_cols = ("mean_velocity_fps", "scaled_speed", "adjusted_frames")
    spans = apply_by_recording(
        _read_track_rows(spark, data_dir), compute_adjusted_spans
    )
    return spans.select(*TRACK_KEY, "span", *metric_cols).withColumns(
        snap_columns_to_zero(*metric_cols)
    )


def track_order_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with repeated, out-of-order or null frame numbers."""
    return audits.track_order_faults(inputs.history(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counted tracks with conflicting or unrecognised labels."""
    return audits.label_conflicts(inputs.history(spark, data_dir))


def _read_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    history = inputs.history(spark, data_dir)
    return history.select(
        *ROW_KEY, "object_id", "centroids_x", "frames", "area", "counted"
    )


def _compute_track_stats(rows: DataFrame, layout: Layout) -> DataFrame:
    velocities = tracks.normalize_direction(tracks.with_velocity(rows, layout), layout)
    return tracks.track_stats(velocities)
