"""Incrementally updates per-track statistics from detections that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tracktally.distributed.joins import join_lookup_table
from tracktally.distributed.ordering import with_previous
from tracktally.functions.labels import is_counted
from tracktally.functions.motion import velocity_sql
from tracktally.functions.numbers import finite_or_null, snap_columns_to_zero
from tracktally.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TRACK_KEY, build_schema
from tracktally.storage.scratch import materialize
from tracktally.streaming.job import StreamJob

_POINT_SCHEMA = build_schema(row_seq=BIGINT, centroids_x=DOUBLE, frames=BIGINT)
_DETECTION_SCHEMA = build_schema(_POINT_SCHEMA, area=DOUBLE, is_counted=BOOLEAN)
_COUNTS_SCHEMA = build_schema(
    source_file=STRING,
    object_id=BIGINT,
    n_rows=BIGINT,
    n_counted=BIGINT,
    first_frame=BIGINT,
)
_TRACKS_SCHEMA = build_schema(
    _COUNTS_SCHEMA, span=BIGINT, std_area=DOUBLE, mean_velocity=DOUBLE
)
_SEGMENTS_SCHEMA = build_schema(
    _COUNTS_SCHEMA,
    segment=BIGINT,
    last_frame=BIGINT,
    n_areas=BIGINT,
    mean_area=DOUBLE,
    area_variance=DOUBLE,
    first_point=_POINT_SCHEMA,
    last_point=_POINT_SCHEMA,
    n_steps=BIGINT,
    velocity_sum=DOUBLE,
    points=ArrayType(_DETECTION_SCHEMA),
)
_SEGMENT_KEY = (*TRACK_KEY, "segment")


class TrackStats(StreamJob):
    """Consumes detections and maintains one row per track.

    A late row changes the velocities before and after it, so positions must be retained as state.
    They are stored in a table, not in executor memory, in segments of `segment_rows` file rows.
    Each micro-batch re-aggregates only the affected segments, then recomputes their tracks from
    the segment aggregates. `segment_rows` must not change once the job has run.
    """

    def __init__(self, spark: SparkSession, path: str, segment_rows: int = 4096):
        super().__init__(spark, path)
        self._segment_rows = segment_rows
        self.segments = self.table("segments", _SEGMENTS_SCHEMA, _SEGMENT_KEY)
        self._tracks = self.table("tracks", _TRACKS_SCHEMA, TRACK_KEY)

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.filter("object_id IS NOT NULL").select(
            *TRACK_KEY,
            F.expr(f"row_seq div {self._segment_rows} AS segment"),
            *_POINT_SCHEMA.names,
            finite_or_null("area").alias("area"),
            is_counted().alias("is_counted"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_detections = self.snapshot(batch_df)
        if not self.segments.has_batch(str(batch_id)):
            affected_segments = self.segments.read_matching(
                new_detections.select(*_SEGMENT_KEY).distinct()
            )
            existing_detections = affected_segments.select(
                *_SEGMENT_KEY, F.inline("points")
            )
            self.segments.merge(
                _aggregate_by_segment(new_detections.unionByName(existing_detections)),
                batch=str(batch_id),
            )
        segments = self.segments.read_matching(
            new_detections.select(*TRACK_KEY).distinct()
        )
        self._tracks.merge(_merge_segments(materialize(segments.drop("points"))))

    def result(self) -> DataFrame:
        return self._tracks.read()


def _aggregate_by_segment(detections: DataFrame) -> DataFrame:
    def get_point(position: int) -> Column:
        return F.element_at("points", position).dropFields("area", "is_counted")

    step_velocity = velocity_sql("get(points, i - 1)", "point")
    points = F.sort_array(F.collect_list(F.struct(*_DETECTION_SCHEMA.names)))
    return (
        # Repartition first: map-side aggregation of the points would not reduce the shuffle size.
        detections.repartition(*_SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(is_counted) AS n_counted"),
            F.expr("min(frames) AS first_frame"),
            F.expr("max(frames) AS last_frame"),
            F.expr("count(area) AS n_areas"),
            F.expr("avg(area) AS mean_area"),
            F.expr("var_pop(area) AS area_variance"),
            points.cast(ArrayType(_DETECTION_SCHEMA)).alias("points"),
        )
        .withColumn(
            "steps",
            F.expr(f"array_compact(transform(points, (point, i) -> {step_velocity}))"),
        )
        .withColumns(
            {
                "first_point": get_point(1),
                "last_point": get_point(-1),
                "n_steps": F.size("steps"),
                "velocity_sum": F.expr(
                    "aggregate(steps, 0D, (total, step) -> total + step)"
                ),
            }
        )
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    # Sum squared deviations from the track mean to avoid catastrophic cancellation.
    track_mean = F.expr(
        "try_divide(sum(n_areas * mean_area), sum(n_areas)) AS track_mean"
    )
    sum_of_squares = "sum(n_areas * (area_variance + pow(mean_area - track_mean, 2)))"
    velocity_sum = "sum(velocity_sum + coalesce(step_in, 0))"
    n_steps = "sum(n_steps) + count(step_in)"
    segments_with_previous = with_previous(
        segments, TRACK_KEY, "segment", ["last_point"]
    )
    return (
        join_lookup_table(
            segments_with_previous,
            materialize(segments.groupBy(*TRACK_KEY).agg(track_mean)),
            TRACK_KEY,
        )
        .withColumn(
            "step_in", F.expr(velocity_sql("previous.last_point", "first_point"))
        )
        .groupBy(*TRACK_KEY)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_counted) AS n_counted"),
            F.expr("min(first_frame) AS first_frame"),
            F.expr("try_subtract(max(last_frame), min(first_frame)) AS span"),
            finite_or_null(
                f"sqrt(try_divide({sum_of_squares}, sum(n_areas) - 1))"
            ).alias("std_area"),
            finite_or_null(f"try_divide({velocity_sum}, {n_steps})").alias(
                "mean_velocity"
            ),
        )
        .withColumns(snap_columns_to_zero("std_area", "mean_velocity"))
    )
