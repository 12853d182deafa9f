"""DuckDB SQL equivalents of the `streams` outputs once all input has been processed."""

from tracktally.queries.files_sql import UPLOADED_DETECTIONS, WAITING_FILES
from tracktally.queries.runs_sql import RUN_ERRORS
from tracktally.queries.scoring_sql import (
    EVALUATION_CTES,
    PRODUCTION_VERSION,
    UPLOADED_FEATURES,
)
from tracktally.queries.tracks_sql import PENDING_TRACK_STATS

STREAM_INGEST_UPLOADS = UPLOADED_DETECTIONS

STREAM_TRACK_STATS = PENDING_TRACK_STATS

STREAM_RUN_ERRORS = RUN_ERRORS

STREAM_BATCH_TRIGGER = f"""
    SELECT check_date, count(*) AS n_arrived,
           (sum(count(*)) OVER (ORDER BY check_date))::BIGINT AS n_waiting, n_waiting >= 15 AS ready
    FROM ({WAITING_FILES}) GROUP BY check_date
"""

STREAM_MONITOR_UPLOADS = f"""
    WITH model_input AS MATERIALIZED (
        SELECT *, {PRODUCTION_VERSION} AS model_version, '' AS variant FROM ({UPLOADED_FEATURES})
    ), {EVALUATION_CTES}, files AS (
        SELECT count(DISTINCT file_name) FROM csv_uploads
        WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
    )
    SELECT name, sizes.n_rows, (FROM files) AS n_files, y, y_pred, error,
           CASE WHEN (FROM files) < 15 THEN 'waiting' WHEN {PRODUCTION_VERSION} IS NULL THEN 'no_model'
                WHEN round(avg(error) OVER (), 9) <= 10 THEN 'healthy' ELSE 'degraded' END AS status
    FROM (SELECT name, count(*) AS n_rows FROM model_input GROUP BY name) sizes
    LEFT JOIN (FROM report WHERE (FROM files) >= 15) USING (name)
"""
