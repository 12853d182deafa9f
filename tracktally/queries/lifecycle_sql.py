"""DuckDB SQL for the `lifecycle` results that do not depend on random sampling or training."""

from tracktally.queries.features_sql import PREPARE_FEATURES, REFRESH_FEATURE_TABLE
from tracktally.queries.files_sql import BUILD_TRAINING_CORPUS, WAITING_FILES
from tracktally.queries.scoring_sql import (
    EVALUATION_CTES,
    LATEST_VERSION,
    PENDING_EVALUATION_CTES,
    PRODUCTION_VERSION,
    REPORT_OF_SCORED,
)

# Equivalent to `register_baseline_model`, excluding the balanced error.
BASELINE_SUMMARY = f"""
    WITH oldest AS (SELECT min(model_version) FROM model_versions), model_input AS (
        SELECT *, (FROM oldest) AS model_version, '' AS variant FROM ({PREPARE_FEATURES})
    ), {EVALUATION_CTES}
    SELECT (FROM oldest) AS model_version, count(*) AS n_names, max(abs(diff)) AS max_diff,
           avg(abs(diff)) AS mean_diff, max(error) AS max_error, avg(error) AS mean_error
    FROM report
"""

# Requires a preceding `rivals` CTE: one row with the `champion` and `challenger` versions.
_MODEL_COMPARISON_CTES = f"""
    model_input AS (
        SELECT *, '' AS variant,
               unnest((SELECT list_distinct([champion, challenger]) FROM rivals)) AS model_version
        FROM ({REFRESH_FEATURE_TABLE})
    ), {EVALUATION_CTES}, errors AS (
        SELECT model_version, avg(error) AS mean_error FROM report GROUP BY model_version
    ), winner AS (
        SELECT challenger FROM rivals
        JOIN errors a ON a.model_version = champion JOIN errors b ON b.model_version = challenger
        WHERE b.mean_error + 1e-9 < a.mean_error
    )
"""

PROMOTE_CHALLENGER = f"""
    WITH rivals AS (SELECT {PRODUCTION_VERSION} AS champion, {LATEST_VERSION} AS challenger), {_MODEL_COMPARISON_CTES}
    SELECT model_version,
           CASE WHEN model_version IN (FROM winner) THEN 'production'
                WHEN EXISTS (FROM winner) THEN nullif(model_alias, 'production')
                ELSE model_alias END AS model_alias,
           mean_error, model_version IN (FROM winner) AS promoted
    FROM model_versions LEFT JOIN errors USING (model_version)
"""

RESUME_INTERRUPTED_CYCLE = f"""
    WITH rivals AS (
        SELECT production_version AS champion, challenger_version AS challenger
        FROM (FROM tracking_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)
        WHERE run_kind = 'retraining' AND run_status <> 'finished'
          AND production_version IN (SELECT model_version FROM model_versions)
          AND challenger_version IN (SELECT model_version FROM model_versions)
    ), {_MODEL_COMPARISON_CTES}, final_rows AS (
        SELECT 'history' AS folder, source_file FROM ({BUILD_TRAINING_CORPUS})
        WHERE EXISTS (FROM winner)
        UNION ALL
        SELECT 'history', source_file FROM history_detections WHERE NOT EXISTS (FROM winner)
        UNION ALL
        SELECT 'pending', source_file FROM pending_detections WHERE NOT EXISTS (FROM winner)
    )
    SELECT folder, source_file, count(*) AS n_rows,
           CASE WHEN EXISTS (FROM winner) THEN 'promoted' WHEN EXISTS (FROM rivals) THEN 'rejected'
                ELSE 'nothing_to_resume' END AS outcome,
           coalesce((FROM winner), {PRODUCTION_VERSION}) AS final_version
    FROM final_rows GROUP BY folder, source_file
"""

DAILY_MONITORING_BACKFILL = f"""
    WITH waiting AS ({WAITING_FILES}), seen AS (
        SELECT source_file, unnest(generate_series(
            check_date, (SELECT max(check_date) FROM waiting), INTERVAL 1 DAY
        ))::DATE AS variant
        FROM waiting
    ), predictions AS ({PENDING_EVALUATION_CTES} SELECT * EXCLUDE (variant) FROM scored), errors AS (
        WITH scored AS (FROM predictions JOIN seen USING (source_file))
        SELECT variant, avg(error) AS error FROM ({REPORT_OF_SCORED}) GROUP BY variant
    )
    SELECT variant AS check_date, n_files, CASE WHEN n_files >= 15 THEN error END AS mean_error,
           CASE WHEN n_files < 15 THEN 'waiting' WHEN {PRODUCTION_VERSION} IS NULL THEN 'no_model'
                WHEN round(error, 9) <= 10 THEN 'healthy' ELSE 'degraded' END AS status
    FROM (SELECT variant, count(*) AS n_files FROM seen GROUP BY variant)
    LEFT JOIN errors USING (variant)
"""
