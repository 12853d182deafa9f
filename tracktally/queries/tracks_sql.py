"""DuckDB SQL equivalents of `tracks`. `_OF_DETECTIONS` fragments read any `detections` relation."""

IS_COUNTED = "coalesce(lower(counted) IN ('true', '1', '1.0'), false)"
IS_TRUE = "coalesce(ground_truth, '') IN ('True Positive', '1', '1.0')"
IS_FALSE = "coalesce(ground_truth, '') IN ('False Positive', '0', '0.0')"

ON_HISTORY = "WITH detections AS (FROM history_detections) FROM"
ON_PENDING = "WITH detections AS (FROM pending_detections) FROM"

_RAW_STEPS = """
    SELECT * EXCLUDE (step), CASE WHEN object_id IS NOT NULL AND isfinite(step) THEN step END
        AS velocity
    FROM (
        SELECT *, (centroids_x - lag(centroids_x) OVER track)
                  / nullif(frames - lag(frames) OVER track, 0) AS step
        FROM detections WINDOW track AS (PARTITION BY source_file, object_id ORDER BY row_seq)
    )
"""

STEPS_OF_DETECTIONS = f"""
    SELECT * REPLACE (
        CASE WHEN avg(velocity) OVER (PARTITION BY source_file) < 0 THEN -velocity
             ELSE velocity END AS velocity
    ), velocity AS raw_velocity
    FROM ({_RAW_STEPS})
"""

_TRACKS = f"""
    SELECT source_file, object_id, count(*) AS n_rows, min(frames) AS first_frame,
           max(frames) - min(frames) AS span, avg(velocity) AS mean_velocity_fps,
           stddev_samp(CASE WHEN isfinite(area) THEN area END) AS std_area,
           std_area / nullif(span, 0) AS adj_std_area,
           count(*) FILTER ({IS_COUNTED}) AS n_counted, avg(raw_velocity) AS mean_velocity
    FROM ({STEPS_OF_DETECTIONS}) WHERE object_id IS NOT NULL GROUP BY source_file, object_id
"""

COUNTED_TRACKS_OF_DETECTIONS = f"""
    SELECT *, lag(object_id) OVER by_id AS previous_object_id,
           first_frame - lag(first_frame, 1, 0) OVER by_id AS dist_between_apps,
           max(mean_velocity_fps) OVER recording - min(mean_velocity_fps) OVER recording AS spread,
           (mean_velocity_fps - min(mean_velocity_fps) OVER recording)
               / CASE WHEN spread < 2.2e-15 THEN 1 ELSE spread END AS scaled_speed,
           span * scaled_speed AS adjusted_frames
    FROM ({_TRACKS}) WHERE n_counted > 0
    WINDOW recording AS (PARTITION BY source_file),
           by_id AS (PARTITION BY source_file ORDER BY object_id)
"""

TRACK_VELOCITY = f"""
    SELECT source_file, row_seq, object_id, velocity FROM ({ON_HISTORY} ({_RAW_STEPS}))
"""

RECORDING_DIRECTION = f"""
    SELECT source_file, count(velocity) AS n_steps, avg(raw_velocity) AS mean_velocity,
           coalesce(mean_velocity < 0, false) AS flipped,
           count(*) FILTER (velocity < 0) AS n_backward_steps
    FROM ({ON_HISTORY} ({STEPS_OF_DETECTIONS})) GROUP BY source_file
"""

TRACK_STATS = (
    f"SELECT * EXCLUDE (n_counted, mean_velocity) FROM ({ON_HISTORY} ({_TRACKS}))"
)

PENDING_TRACK_STATS = f"""
    SELECT source_file, object_id, n_rows, n_counted, first_frame, span, std_area, mean_velocity
    FROM ({ON_PENDING} ({_TRACKS}))
"""

APPEARANCE_GAPS = f"""
    SELECT source_file, object_id, first_frame, previous_object_id, dist_between_apps
    FROM ({ON_HISTORY} ({COUNTED_TRACKS_OF_DETECTIONS}))
"""

SPEED_ADJUSTED_SPAN = f"""
    SELECT source_file, object_id, span, mean_velocity_fps, scaled_speed, adjusted_frames
    FROM ({ON_HISTORY} ({COUNTED_TRACKS_OF_DETECTIONS}))
"""

TRACK_ORDER_FAULTS = """
    SELECT source_file, object_id, count(*) AS n_rows,
           count(*) FILTER (frames = earlier) AS n_repeated,
           count(*) FILTER (frames < earlier) AS n_backward,
           count(*) FILTER (frames IS NULL) AS n_missing,
           min(row_seq) FILTER (frames IS NULL OR frames <= earlier) AS first_fault_row
    FROM (
        SELECT *, lag(frames) OVER (PARTITION BY source_file, object_id ORDER BY row_seq) AS earlier
        FROM history_detections WHERE object_id IS NOT NULL
    )
    GROUP BY source_file, object_id HAVING n_repeated + n_backward + n_missing > 0
"""

LABEL_CONFLICTS = f"""
    SELECT source_file, object_id, count(*) FILTER ({IS_TRUE}) AS n_true,
           count(*) FILTER ({IS_FALSE}) AS n_false, count(*) - n_true - n_false AS n_unknown,
           (n_true + n_unknown) / count(*) AS true_share,
           first(ground_truth ORDER BY row_seq) FILTER (
               ground_truth IS NOT NULL AND NOT ({IS_TRUE} OR {IS_FALSE})
           ) AS first_unknown
    FROM history_detections WHERE object_id IS NOT NULL AND {IS_COUNTED}
    GROUP BY source_file, object_id HAVING n_unknown > 0 OR (n_true > 0 AND n_false > 0)
"""
