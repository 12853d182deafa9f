"""DuckDB SQL equivalents of the queries in `runs`."""

# Absolute percentage error of the predicted count {1} relative to the true count {0}.
ERROR_TEMPLATE = """
    CASE WHEN {0} > 0 THEN 100 * abs({0} - {1}) / {0} WHEN {1} > 0 THEN 'Infinity'::DOUBLE END
"""
ERROR = ERROR_TEMPLATE.format("y", "y_pred")

VOTE_OBJECTS = """
    SELECT run_id, model_version, name, object_id, count(*) AS n_rows, avg(y::INT) AS y,
           avg(y_pred::INT) AS share_pred, (avg(y_pred::INT) > 0.5)::INT AS y_pred
    FROM run_predictions GROUP BY run_id, model_version, name, object_id
"""

RUN_ERRORS = f"""
    SELECT *, {ERROR} AS error FROM (
        SELECT run_id, model_version, name, count(*) AS n_objects, sum(y) AS y,
               sum(y_pred)::DOUBLE AS y_pred
        FROM ({VOTE_OBJECTS}) GROUP BY run_id, model_version, name
    )
"""

LOG_RUN_REPORTS = f"""
    SELECT run_id, model_version, name, run_kind, run_status, y, y_pred, y - y_pred AS diff, error
    FROM ({RUN_ERRORS}) LEFT JOIN tracking_runs USING (run_id)
"""

RUN_ERROR_SUMMARY = f"""
    SELECT run_id, model_version, count(*) AS n_names, max(abs(y - y_pred)) AS max_diff,
           avg(abs(y - y_pred)) AS mean_diff, max(error) AS max_error, avg(error) AS mean_error,
           coalesce(round(mean_error, 9) > 10, true) AS degraded
    FROM ({RUN_ERRORS}) GROUP BY run_id, model_version
"""

WORST_RECORDINGS = f"""
    SELECT run_id, model_version,
           (row_number() OVER (PARTITION BY run_id, model_version
                               ORDER BY round(error, 6) DESC, name))::INT AS place,
           name, y, y_pred, error
    FROM ({RUN_ERRORS}) WHERE error IS NOT NULL QUALIFY place <= 5
"""

MISSES_AND_FALSE_ALARMS = f"""
    SELECT run_id, model_version, name,
           count(*) FILTER (y > 0.5 AND y_pred = 1) AS hits,
           count(*) FILTER (y > 0.5 AND y_pred = 0) AS misses,
           count(*) FILTER (y <= 0.5 AND y_pred = 1) AS false_alarms,
           count(*) FILTER (y <= 0.5 AND y_pred = 0) AS rejections,
           least(misses, false_alarms) AS cancelled,
           hits / nullif(hits + false_alarms, 0) AS object_precision,
           hits / nullif(hits + misses, 0) AS object_recall
    FROM ({VOTE_OBJECTS}) GROUP BY run_id, model_version, name
"""

PERSISTENTLY_WRONG_OBJECTS = f"""
    SELECT name, object_id, count(DISTINCT run_id) AS n_runs,
           count(DISTINCT model_version) AS n_models,
           count(*) FILTER (y > 0.5 AND y_pred = 0) AS n_misses,
           count(*) FILTER (y <= 0.5 AND y_pred = 1) AS n_false_alarms
    FROM ({VOTE_OBJECTS}) GROUP BY name, object_id
    HAVING n_models >= 2 AND n_misses + n_false_alarms = count(*)
"""

VOTE_THRESHOLD_SWEEP = f"""
    WITH objects AS (
        SELECT run_id, model_version, name, avg(y::INT) AS y, count(*) AS n_rows,
               count(*) FILTER (y_pred) AS n_votes
        FROM run_predictions GROUP BY run_id, model_version, name, object_id
    ), counts AS (
        SELECT run_id, model_version, threshold_pct, sum(y) AS y,
               count(*) FILTER (100 * n_votes > threshold_pct * n_rows) AS y_pred
        FROM (SELECT *, unnest(range(10, 100, 10))::INT AS threshold_pct FROM objects)
        GROUP BY run_id, model_version, threshold_pct, name
    )
    SELECT run_id, model_version, threshold_pct, sum(y_pred)::BIGINT AS n_accepted,
           avg({ERROR}) AS mean_error
    FROM counts GROUP BY run_id, model_version, threshold_pct
"""

MONITORING_ERROR_TREND = f"""
    WITH checks AS (
        SELECT r.run_id, production_version, mean_error, coalesce(degraded, true) AS degraded,
               row_number() OVER in_time AS run_no,
               mean_error - lag(mean_error) OVER in_time AS step
        FROM tracking_runs r LEFT JOIN ({RUN_ERROR_SUMMARY}) s
            ON s.run_id = r.run_id AND s.model_version = r.production_version
        WHERE run_kind = 'monitoring' AND run_status = 'finished'
        WINDOW in_time AS (ORDER BY started_at, r.run_id)
    ), spells AS (
        SELECT *, run_no - row_number() OVER (PARTITION BY production_version, degraded
                                              ORDER BY run_no) AS spell
        FROM checks
    )
    SELECT run_id, production_version, mean_error, degraded,
           CASE WHEN isfinite(step) THEN step END AS error_change,
           degraded::INT * row_number() OVER (PARTITION BY production_version, degraded, spell
                                              ORDER BY run_no) AS degraded_streak
    FROM spells
"""

COMPARE_LOGGED_MODELS = f"""
    WITH summary AS ({RUN_ERROR_SUMMARY})
    SELECT r.run_id, production_version, challenger_version, a.mean_error AS champion_error,
           b.mean_error AS challenger_error,
           coalesce(b.mean_error + 1e-9 < a.mean_error, false) AS promote
    FROM tracking_runs r
    LEFT JOIN summary a ON a.run_id = r.run_id AND a.model_version = production_version
    LEFT JOIN summary b ON b.run_id = r.run_id AND b.model_version = challenger_version
    WHERE run_kind = 'retraining'
"""

MODEL_DISAGREEMENTS = f"""
    WITH votes AS ({VOTE_OBJECTS})
    SELECT r.run_id, a.name, a.object_id, a.y, a.y_pred AS champion_vote,
           b.y_pred AS challenger_vote, (b.y_pred = 1) = (a.y > 0.5) AS challenger_right
    FROM tracking_runs r
    JOIN votes a ON a.run_id = r.run_id AND a.model_version = production_version
    JOIN votes b ON b.run_id = r.run_id AND b.model_version = challenger_version
        AND b.name = a.name AND b.object_id = a.object_id
    WHERE run_kind = 'retraining' AND a.y_pred <> b.y_pred
"""
