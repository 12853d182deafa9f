"""DuckDB SQL equivalents of the queries in `features`."""

from tracktally.queries.files_sql import BUILD_TRAINING_CORPUS
from tracktally.queries.tracks_sql import (
    COUNTED_TRACKS_OF_DETECTIONS,
    IS_COUNTED,
    IS_FALSE,
    IS_TRUE,
    ON_HISTORY,
    ON_PENDING,
    STEPS_OF_DETECTIONS,
)
from tracktally.schemas import FEATURES, MEASUREMENTS

FEATURE_LIST = ", ".join(FEATURES)

_FINITE_MEASUREMENTS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in MEASUREMENTS
)

_ROBUST_SCALE_TEMPLATE = """
    ({0} - quantile_cont({0}, 0.5) OVER recording) / CASE
        WHEN quantile_cont({0}, 0.75) OVER recording - quantile_cont({0}, 0.25) OVER recording
             < 2.2e-15 THEN 1
        ELSE quantile_cont({0}, 0.75) OVER recording - quantile_cont({0}, 0.25) OVER recording
    END AS {0}
"""

_UNSCALED = f"""
    SELECT *, {" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)} AS complete
    FROM (
        SELECT source_file, row_seq, name, object_id, ground_truth, {FEATURE_LIST}
        FROM (
            SELECT source_file, row_seq, split_part(source_file, '.', 1) AS name, object_id,
                   NOT {IS_FALSE} AS ground_truth, {_FINITE_MEASUREMENTS}, span::DOUBLE AS frames,
                   velocity, mean_velocity_fps, std_area, adj_std_area,
                   dist_between_apps::DOUBLE AS dist_between_apps, adjusted_frames
            FROM ({STEPS_OF_DETECTIONS})
            LEFT JOIN ({COUNTED_TRACKS_OF_DETECTIONS}) USING (source_file, object_id)
            WHERE {IS_COUNTED}
        )
    )
"""

FEATURES_OF_DETECTIONS = f"""
    SELECT * EXCLUDE (complete) FROM (
        SELECT * REPLACE ({", ".join(map(_ROBUST_SCALE_TEMPLATE.format, FEATURES))})
        FROM ({_UNSCALED}) WINDOW recording AS (PARTITION BY source_file)
    ) WHERE complete
"""

COUNTED_LABELLED_DETECTIONS = f"""
    SELECT source_file, row_seq, object_id, NOT {IS_FALSE} AS ground_truth,
           {IS_TRUE} OR {IS_FALSE} AS label_known
    FROM pending_detections WHERE {IS_COUNTED}
"""

UNSCALED_FEATURES = f"{ON_HISTORY} ({_UNSCALED})"

PREPARE_FEATURES = f"{ON_HISTORY} ({FEATURES_OF_DETECTIONS})"

PENDING_FEATURES = f"{ON_PENDING} ({FEATURES_OF_DETECTIONS})"

REFRESH_FEATURE_TABLE = f"""
    WITH detections AS ({BUILD_TRAINING_CORPUS})
    SELECT source_file, row_seq, name, object_id, ground_truth, origin, {FEATURE_LIST}
    FROM ({FEATURES_OF_DETECTIONS})
    JOIN (SELECT DISTINCT source_file, origin FROM detections) USING (source_file)
"""

SCALER_PARAMETERS = f"""
    SELECT source_file, feature, count(value) AS n_values, quantile_cont(value, 0.25) AS q25,
           quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
           CASE WHEN q75 - q25 < 2.2e-15 THEN 1 ELSE q75 - q25 END AS divisor
    FROM ({UNSCALED_FEATURES}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_LIST}))
    GROUP BY source_file, feature
"""

ROBUST_SCALE_MEASUREMENTS = f"""
    SELECT source_file, row_seq, {", ".join(map(_ROBUST_SCALE_TEMPLATE.format, MEASUREMENTS))}
    FROM (SELECT source_file, row_seq, {_FINITE_MEASUREMENTS} FROM history_detections)
    WINDOW recording AS (PARTITION BY source_file)
"""

ROW_ATTRITION = f"""
    WITH classed AS (
        SELECT source_file, object_id, CASE
            WHEN NOT {IS_COUNTED} THEN 'uncounted'
            WHEN object_id IS NULL THEN 'without_id'
            WHEN row_seq = min(row_seq) OVER (PARTITION BY source_file, object_id) THEN 'start'
            WHEN complete THEN 'kept' ELSE 'incomplete' END AS fate
        FROM history_detections
        LEFT JOIN (SELECT source_file, row_seq, complete FROM ({UNSCALED_FEATURES}))
            USING (source_file, row_seq)
    )
    SELECT source_file, count(*) AS n_rows,
           count(*) FILTER (fate = 'uncounted') AS n_uncounted,
           count(*) FILTER (fate = 'without_id') AS n_without_id,
           count(*) FILTER (fate = 'start') AS n_track_starts,
           count(*) FILTER (fate = 'incomplete') AS n_incomplete,
           count(*) FILTER (fate = 'kept') AS n_kept,
           count(DISTINCT object_id) FILTER (fate <> 'uncounted')
               - count(DISTINCT object_id) FILTER (fate = 'kept') AS n_lost_tracks
    FROM classed GROUP BY source_file
"""

CLASS_WEIGHTS = f"""
    SELECT ground_truth, count(*) AS n_rows, count(DISTINCT (name, object_id)) AS n_objects,
           sum(count(*)) OVER () / (2 * count(*)) AS weight
    FROM ({PREPARE_FEATURES}) GROUP BY ground_truth
"""

FEATURE_PROFILE_BY_LABEL = f"""
    SELECT feature, ground_truth, count(*) AS n_rows, avg(value) AS mean_value,
           stddev_samp(value) AS std_value, min(value) AS min_value, median(value) AS median_value,
           max(value) AS max_value
    FROM ({PREPARE_FEATURES}) UNPIVOT (value FOR feature IN ({FEATURE_LIST}))
    GROUP BY feature, ground_truth
"""

FEATURE_DRIFT = f"""
    WITH feature_values AS (
        FROM (SELECT *, false AS is_new FROM ({PREPARE_FEATURES})
              UNION ALL SELECT *, true FROM ({PENDING_FEATURES}))
        UNPIVOT (value FOR feature IN ({FEATURE_LIST}))
    ), shares AS (
        SELECT *, sum(is_new::INT) OVER at_most / nullif(sum(is_new::INT) OVER whole, 0)
                  - sum(1 - is_new::INT) OVER at_most / nullif(sum(1 - is_new::INT) OVER whole, 0)
                  AS gap
        FROM feature_values
        WINDOW whole AS (PARTITION BY feature, ground_truth),
               at_most AS (PARTITION BY feature, ground_truth ORDER BY round(value, 6))
    )
    SELECT feature, ground_truth, count(*) FILTER (NOT is_new) AS n_history,
           count(*) FILTER (is_new) AS n_pending,
           avg(value) FILTER (is_new) - avg(value) FILTER (NOT is_new) AS mean_shift,
           max(abs(gap)) AS ks_distance
    FROM (SELECT feature, unnest([true, false]) AS ground_truth
          FROM (SELECT unnest({list(FEATURES)}) AS feature))
    LEFT JOIN shares USING (feature, ground_truth)
    GROUP BY feature, ground_truth
"""
