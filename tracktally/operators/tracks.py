"""Track motion and shape features. A track is a file's rows with one object id, in file order.

Run transforms that take a `Layout` through `apply_by_recording`, which selects one per recording.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.layout import Aggregates, Job, Layout, aggregate
from tracktally.functions.labels import is_counted
from tracktally.functions.motion import velocity_sql
from tracktally.functions.numbers import finite_or_null
from tracktally.operators.scaling import minmax_scale
from tracktally.schemas import RECORDING_KEY, TRACK_KEY


def with_velocity(detections: DataFrame, layout: Layout) -> DataFrame:
    """Add `velocity`: pixels moved horizontally per frame since the track's previous row.

    It is null on a track's first row, on a repeated frame, and where a value is missing.
    """
    df = layout.with_previous(
        detections, TRACK_KEY, "row_seq", ["centroids_x", "frames"]
    )
    velocity_expr = velocity_sql("previous", "struct(centroids_x, frames)")
    return df.withColumn("velocity", F.expr(_null_if_untracked(velocity_expr))).drop(
        "previous"
    )


def normalize_direction(velocities: DataFrame, layout: Layout) -> DataFrame:
    """Negate all velocities in recordings whose mean velocity is negative (leftward)."""
    df = layout.with_recording_aggregates(velocities, {"drift": F.avg("velocity")})
    normalized_velocity = F.expr("if(drift < 0, 0 - velocity, velocity)")
    return df.withColumn("velocity", normalized_velocity).drop("drift")


def summarize_direction(velocities: DataFrame) -> DataFrame:
    """Report whether `normalize_direction` flips each recording, and count its backward steps."""
    flipped_sql = "coalesce(avg(velocity) < 0, false)"
    backward_count_sql = (
        f"if({flipped_sql}, count_if(velocity > 0), count_if(velocity < 0))"
    )
    return velocities.groupBy(*RECORDING_KEY).agg(
        F.expr("count(velocity) AS n_steps"),
        F.expr("avg(velocity) AS mean_velocity"),
        F.expr(f"{flipped_sql} AS flipped"),
        F.expr(f"{backward_count_sql} AS n_backward_steps"),
    )


def get_counted_track_starts(detections: DataFrame) -> DataFrame:
    """Return the `first_frame` of each track with a counted row. Does not require `velocity`."""
    aggs = {
        name: _build_track_aggregates()[name]
        for name in ("first_frame", "has_counted_row")
    }
    tracked = detections.filter("object_id IS NOT NULL")
    return aggregate(tracked, TRACK_KEY, aggs).filter("has_counted_row")


def track_stats(velocities: DataFrame) -> DataFrame:
    """Aggregate to one row per track, including both counted and uncounted rows."""
    tracked = velocities.filter("object_id IS NOT NULL")
    return with_area_jitter(
        _with_span(aggregate(tracked, TRACK_KEY, _build_track_aggregates()))
    )


def with_track_stats(
    velocities: DataFrame, layout: Layout, then: Job = lambda tracks, _: tracks
) -> DataFrame:
    """Add the `track_stats` columns, and any columns `then` derives from them, to every row."""
    return layout.with_track_aggregates(
        velocities,
        _build_track_aggregates(),
        lambda tracks, track_layout: then(
            with_area_jitter(_with_span(tracks)), track_layout
        ),
    )


def with_area_jitter(tracks: DataFrame) -> DataFrame:
    """Add `adj_std_area`: the standard deviation of bounding box area divided by track span."""
    return tracks.withColumn("adj_std_area", F.try_divide("std_area", "span"))


def with_appearance_gap(tracks: DataFrame, layout: Layout) -> DataFrame:
    """Add `dist_between_apps`: frames since the track with the next lower id first appeared.

    The gap can be negative. For a recording's first track, it equals `first_frame`.
    """
    lag_cols = ["object_id", "first_frame"]
    tracks = layout.with_previous(
        tracks, RECORDING_KEY, "object_id", lag_cols, ties=True
    )
    prev_first_frame = F.expr("if(previous.object_id IS NULL, 0, previous.first_frame)")
    gap_cols = {
        "previous_object_id": F.col("previous.object_id"),
        "dist_between_apps": F.try_subtract("first_frame", prev_first_frame),
    }
    return tracks.withColumns(gap_cols).drop("previous")


def speed_adjusted_span(tracks: DataFrame, layout: Layout) -> DataFrame:
    """Add `adjusted_frames`: the span weighted by track speed, min-max scaled per recording."""
    tracks = minmax_scale(tracks, "mean_velocity_fps", "scaled_speed", layout)
    return tracks.withColumn("adjusted_frames", finite_or_null("span * scaled_speed"))


def _build_track_aggregates() -> Aggregates:
    frames = F.expr(_null_if_untracked("frames"))
    return {
        "n_rows": F.count("*"),
        "has_counted_row": F.max(is_counted()),
        "first_frame": F.min(frames),
        "last_frame": F.max(frames),
        "mean_velocity_fps": F.avg("velocity"),
        "std_area": F.stddev_samp(finite_or_null(_null_if_untracked("area"))),
    }


def _with_span(tracks: DataFrame) -> DataFrame:
    return tracks.withColumns(
        {
            "span": F.try_subtract("last_frame", "first_frame"),
            "mean_velocity_fps": finite_or_null("mean_velocity_fps"),
            "std_area": finite_or_null("std_area"),
        }
    )


def _null_if_untracked(expr: str) -> str:
    """Return SQL that evaluates to null if `object_id` is null, and to `expr` otherwise.

    Rows without an id belong to no track, even though Spark groups null keys together.
    """
    return f"if(object_id IS NULL, null, {expr})"
