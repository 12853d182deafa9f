"""DuckDB SQL equivalents of the queries in `scoring`.

`SCORED` and the fragments built on it read `model_input`: feature rows with the `model_version` to
apply and a `variant` that distinguishes copies of the same row. They traverse the trees in `nodes`.
"""

from tracktally.queries.features_sql import (
    FEATURES_OF_DETECTIONS,
    PENDING_FEATURES,
    PREPARE_FEATURES,
)
from tracktally.queries.files_sql import INGEST_CSV_FOLDER, WAITING_FILES
from tracktally.queries.runs_sql import ERROR, ERROR_TEMPLATE
from tracktally.queries.tracks_sql import IS_COUNTED, IS_FALSE
from tracktally.schemas import FEATURES

SCORED = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS input_no, * FROM model_input
    ), walk AS (
        SELECT input_no, nodes.* FROM numbered JOIN nodes USING (model_version) WHERE node_no = 0
        UNION ALL
        SELECT input_no, child.*
        FROM walk JOIN numbered USING (input_no)
        JOIN nodes child ON child.model_version = walk.model_version
            AND child.tree_no = walk.tree_no
            AND child.node_no = CASE WHEN CASE walk.feature_no
                {" ".join(f"WHEN {index} THEN {name}" for index, name in enumerate(FEATURES))}
                END <= walk.threshold THEN walk.left_no ELSE walk.right_no END
        WHERE walk.feature_no <> -1
    )
    SELECT variant, source_file, row_seq, name, object_id, model_version, ground_truth AS y, p_true,
           p_true > 0.5 AS y_pred
    FROM numbered
    JOIN (SELECT input_no, avg(p_true) AS p_true FROM walk WHERE feature_no = -1 GROUP BY input_no)
        USING (input_no)
"""

VOTES_OF_SCORED = """
    SELECT variant, model_version, name, object_id, count(*) AS n_rows, avg(y::INT) AS y,
           (avg(y_pred::INT) > 0.5)::INT AS y_pred
    FROM scored GROUP BY variant, model_version, name, object_id
"""

REPORT_OF_SCORED = f"""
    SELECT *, y - y_pred AS diff, {ERROR} AS error FROM (
        SELECT variant, model_version, name, sum(n_rows)::BIGINT AS n_rows, sum(y) AS y,
               sum(y_pred)::DOUBLE AS y_pred
        FROM ({VOTES_OF_SCORED}) GROUP BY variant, model_version, name
    )
"""

PRODUCTION_VERSION = (
    "(SELECT max(model_version) FROM model_versions WHERE model_alias = 'production')"
)
LATEST_VERSION = "(SELECT max(model_version) FROM model_versions)"

# Requires a preceding `model_input` CTE. Defines `scored`, `votes` and `report`.
EVALUATION_CTES = f"""
    nodes AS (FROM forest_nodes), scored AS MATERIALIZED ({SCORED}),
    votes AS ({VOTES_OF_SCORED}), report AS ({REPORT_OF_SCORED})
"""

_SELECT_WITH_PRODUCTION_VERSION = f"SELECT *, {PRODUCTION_VERSION} AS model_version"
_HISTORY_INPUT_CTE = f"WITH model_input AS ({_SELECT_WITH_PRODUCTION_VERSION}, '' AS variant FROM ({PREPARE_FEATURES}))"
_PENDING_INPUT_CTE = f"WITH model_input AS ({_SELECT_WITH_PRODUCTION_VERSION}, '' AS variant FROM ({PENDING_FEATURES}))"

HISTORY_EVALUATION_CTES = f"{_HISTORY_INPUT_CTE}, {EVALUATION_CTES}"
PENDING_EVALUATION_CTES = f"{_PENDING_INPUT_CTE}, {EVALUATION_CTES}"

UPLOADED_FEATURES = f"""
    WITH detections AS MATERIALIZED (SELECT * EXCLUDE (name) FROM ({INGEST_CSV_FOLDER}))
    FROM ({FEATURES_OF_DETECTIONS})
"""

SCORE_DETECTIONS = f"{HISTORY_EVALUATION_CTES} SELECT * EXCLUDE (variant) FROM scored"

COUNT_ERROR_REPORT = (
    f"{HISTORY_EVALUATION_CTES} SELECT name, y, y_pred, diff, error FROM report"
)

# Equivalent to `evaluate_folder_newest_model`, excluding the sampling-dependent balanced error.
NEWEST_MODEL_UPLOAD_REPORT = f"""
    WITH model_input AS (
        SELECT *, {LATEST_VERSION} AS model_version, '' AS variant FROM ({UPLOADED_FEATURES})
    ), {EVALUATION_CTES}
    SELECT name, model_version, y, y_pred, diff, error FROM report
"""

_NAMED_PENDING = (
    "SELECT *, split_part(source_file, '.', 1) AS name FROM pending_detections"
)

COUNT_OBJECTS_PER_RECORDING = f"""
    {PENDING_EVALUATION_CTES}
    SELECT name, count(DISTINCT source_file) AS n_files,
           count(DISTINCT object_id) FILTER ({IS_COUNTED}) AS n_tracked,
           count(DISTINCT object_id) FILTER (y_pred = 1) AS n_real,
           count(DISTINCT object_id) FILTER (y_pred = 0) AS n_false,
           count(DISTINCT object_id) FILTER ({IS_COUNTED} AND y_pred IS NULL) AS n_unscored
    FROM ({_NAMED_PENDING}) LEFT JOIN votes USING (name, object_id) GROUP BY name
"""

REMOVE_FALSE_TRACKS = f"""
    {PENDING_EVALUATION_CTES}
    SELECT source_file, row_seq, CASE WHEN y_pred = 1 THEN 'real' ELSE 'unscored' END AS verdict,
           object_id, centroids_x, centroids_y, aspect_ratio, area, frames, scores, counted,
           ground_truth
    FROM ({_NAMED_PENDING}) LEFT JOIN votes USING (name, object_id)
    WHERE y_pred IS DISTINCT FROM 0
"""

CLASSIFIER_GAIN_OVER_TRACKER = f"""
    {HISTORY_EVALUATION_CTES}, tracked AS (
        SELECT split_part(source_file, '.', 1) AS name, object_id,
               avg((NOT {IS_FALSE})::INT) AS truth
        FROM history_detections WHERE {IS_COUNTED} AND object_id IS NOT NULL GROUP BY ALL
    )
    SELECT name, sum(truth) AS true_count, count(*) AS tracker_count,
           count(*) FILTER (y_pred = 1) AS model_count,
           {ERROR_TEMPLATE.format("true_count", "tracker_count")} AS tracker_error,
           {ERROR_TEMPLATE.format("true_count", "model_count")} AS model_error,
           CASE WHEN isfinite(tracker_error) AND isfinite(model_error)
                THEN tracker_error - model_error END AS gain
    FROM tracked LEFT JOIN votes USING (name, object_id) GROUP BY name
"""

DETECTION_QUALITY_METRICS = f"""
    WITH model_input AS (
        {_SELECT_WITH_PRODUCTION_VERSION}, 'history' AS variant FROM ({PREPARE_FEATURES})
        UNION ALL {_SELECT_WITH_PRODUCTION_VERSION}, 'pending' FROM ({PENDING_FEATURES})
    ), {EVALUATION_CTES}, ranked AS (
        SELECT *, rank() OVER (PARTITION BY variant ORDER BY p_true)
                  + (count(*) OVER (PARTITION BY variant, p_true) - 1) / 2 AS mid_rank
        FROM scored
    )
    SELECT variant AS folder, count(*) FILTER (y AND y_pred) AS hits,
           count(*) FILTER (y AND NOT y_pred) AS misses,
           count(*) FILTER (NOT y AND y_pred) AS false_alarms,
           count(*) FILTER (NOT y AND NOT y_pred) AS rejections,
           avg(pow(p_true - y::INT, 2)) AS brier,
           (avg(mid_rank) FILTER (y) - (hits + misses + 1) / 2)
               / nullif(false_alarms + rejections, 0) AS roc_auc
    FROM ranked GROUP BY variant
"""

ERROR_BY_TRACK_LENGTH = f"""
    {HISTORY_EVALUATION_CTES}
    SELECT pow(2, floor(log2(n_rows + 0.5)))::BIGINT AS min_length, count(*) AS n_objects,
           count(*) FILTER (y > 0.5) AS n_real, count(*) FILTER (y > 0.5 AND y_pred = 0) AS misses,
           count(*) FILTER (y <= 0.5 AND y_pred = 1) AS false_alarms,
           (misses + false_alarms) / n_objects AS wrong_share
    FROM votes GROUP BY min_length
"""

MODEL_LEADERBOARD = f"""
    WITH model_input AS (
        SELECT *, unnest((SELECT list(model_version) FROM model_versions)) AS model_version,
               '' AS variant
        FROM ({PENDING_FEATURES})
    ), {EVALUATION_CTES}
    SELECT model_version, model_alias IS NOT DISTINCT FROM 'production' AS is_production,
           avg(error) AS mean_error, max(error) AS max_error, avg(diff) AS mean_bias,
           (row_number() OVER (ORDER BY round(avg(error), 6) NULLS LAST, model_version DESC))::INT
               AS place
    FROM model_versions LEFT JOIN report USING (model_version) GROUP BY model_version, model_alias
"""

# Treat each forest size as a separate model, using its tree count as the `model_version`.
FOREST_SIZE_CURVE = f"""
    WITH newest AS (
        SELECT *, dense_rank() OVER (ORDER BY tree_no) AS tree_rank
        FROM forest_nodes WHERE model_version = {LATEST_VERSION}
    ), sizes AS (
        SELECT list_distinct(list_filter([1, 3, 10, 30, 100, n], lambda size: size <= n)) AS wanted
        FROM (SELECT max(tree_rank) AS n FROM newest)
    ), nodes AS (
        SELECT * EXCLUDE (tree_rank) FROM (
            SELECT * REPLACE (unnest((SELECT wanted FROM sizes)) AS model_version) FROM newest
        ) WHERE tree_rank <= model_version
    ), model_input AS (
        SELECT *, unnest((SELECT wanted FROM sizes)) AS model_version, '' AS variant
        FROM ({PENDING_FEATURES})
    ), scored AS MATERIALIZED ({SCORED}), changes AS (
        SELECT model_version, count(*) FILTER (y_pred <> with_all) AS n_changed_objects
        FROM (SELECT *, arg_max(y_pred, model_version) OVER (PARTITION BY name, object_id)
                  AS with_all
              FROM ({VOTES_OF_SCORED}))
        GROUP BY model_version
    )
    SELECT model_version::INT AS n_trees, avg(error) AS mean_error,
           coalesce(max(n_changed_objects), 0) AS n_changed_objects
    FROM (SELECT unnest(wanted) AS model_version FROM sizes)
    LEFT JOIN ({REPORT_OF_SCORED}) USING (model_version) LEFT JOIN changes USING (model_version)
    GROUP BY model_version
"""

_ABLATED_FEATURES = ", ".join(
    f"CASE WHEN variant = '{name}' THEN 0 ELSE {name} END AS {name}"
    for name in FEATURES
)

FEATURE_ABLATION_IMPORTANCE = f"""
    WITH model_input AS (
        SELECT * REPLACE ({_ABLATED_FEATURES})
        FROM ({_SELECT_WITH_PRODUCTION_VERSION}, unnest({["", *FEATURES]}) AS variant FROM ({PENDING_FEATURES}))
    ), {EVALUATION_CTES}, changed_rows AS (
        SELECT a.variant, count(*) FILTER (a.y_pred <> b.y_pred) AS n_changed_rows
        FROM scored a JOIN scored b USING (source_file, row_seq) WHERE b.variant = '' GROUP BY ALL
    ), changed_objects AS (
        SELECT a.variant, count(*) FILTER (a.y_pred <> b.y_pred) AS n_changed_objects
        FROM votes a JOIN votes b USING (name, object_id) WHERE b.variant = '' GROUP BY ALL
    )
    SELECT variant AS feature, n_changed_rows, n_changed_objects, avg(error) AS mean_error,
           (SELECT avg(error) FROM report WHERE variant = '') AS baseline_error
    FROM report JOIN changed_rows USING (variant) JOIN changed_objects USING (variant)
    WHERE variant <> '' GROUP BY variant, n_changed_rows, n_changed_objects
"""

UNCERTAIN_OBJECTS = f"""
    {PENDING_EVALUATION_CTES}
    SELECT name, object_id, count(*) AS n_rows, avg(y_pred::INT) AS share_pred,
           avg(p_true) AS mean_p_true, (share_pred > 0.5)::INT AS y_pred
    FROM scored GROUP BY name, object_id HAVING share_pred BETWEEN 0.25 AND 0.75
"""

ERROR_BY_ARRIVAL_DAY = f"""
    WITH model_input AS (
        {_SELECT_WITH_PRODUCTION_VERSION}, check_date AS variant
        FROM ({PENDING_FEATURES}) JOIN ({WAITING_FILES}) USING (source_file)
    ), {EVALUATION_CTES}
    SELECT variant AS check_date, count(*) AS n_names, max(abs(diff)) AS max_diff,
           avg(abs(diff)) AS mean_diff, max(error) AS max_error, avg(error) AS mean_error,
           coalesce(round(mean_error, 9) > 10, true) AS degraded
    FROM report GROUP BY variant
"""
