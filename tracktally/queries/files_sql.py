"""DuckDB SQL equivalents of the queries in `files`."""

_UPLOAD_FIELDS = r"""
    SELECT upload_id, file_name, line_no,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){9}') AS well_formed,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
           ) AS field
    FROM (
        SELECT upload_id, file_name, unnest(lines) AS line,
               generate_subscripts(lines, 1) - 1 AS line_no
        FROM (
            SELECT *, list_filter(
                regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                lambda line: line <> ''
            ) AS lines
            FROM csv_uploads
        )
    )
"""

VALIDATE_CSV_UPLOADS = rf"""
    WITH lines AS (
        SELECT *,
               len(list_filter(
                   [field[1], field[6]],
                   lambda f: f <> 'NaN' AND NOT (regexp_full_match(f, '[+-]?\d+(\.0)?')
                       AND try_cast(split_part(f, '.', 1) AS BIGINT) IS NOT NULL)
               )) + len(list_filter(
                   [field[2], field[3], field[4], field[5], field[7]],
                   lambda f: NOT regexp_full_match(f, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               )) AS n_bad_numbers
        FROM ({_UPLOAD_FIELDS})
    ), faults AS (
        SELECT upload_id, count(*) - 1 AS n_lines,
               min(line_no) FILTER (NOT well_formed) AS malformed,
               min(line_no) FILTER (n_bad_numbers > 0 AND line_no > 0) AS mistyped
        FROM lines GROUP BY upload_id
    ), judged AS (
        SELECT *, CASE
            WHEN file_name NOT LIKE '%.csv' OR file_name LIKE '%/%' THEN 'ignored'
            WHEN row_number() OVER (PARTITION BY file_name
                                    ORDER BY modified_at DESC, upload_id DESC) > 1 THEN 'superseded'
            WHEN coalesce(n_lines, 0) = 0 THEN 'empty'
            WHEN malformed IS NOT NULL THEN 'wrong_columns'
            WHEN mistyped IS NOT NULL THEN 'bad_number'
            ELSE 'ok' END AS status
        FROM csv_uploads LEFT JOIN faults USING (upload_id)
    )
    SELECT upload_id, file_name, status, coalesce(n_lines, 0) AS n_lines,
           CASE status WHEN 'wrong_columns' THEN malformed
                       WHEN 'bad_number' THEN mistyped END AS first_bad_line
    FROM judged
"""

UPLOADED_DETECTIONS = f"""
    SELECT file_name AS source_file, line_no AS row_seq, upload_id,
           split_part(file_name, '.', 1) AS name,
           try_cast(split_part(field[1], '.', 1) AS BIGINT) AS object_id,
           try_cast(nullif(field[2], 'NaN') AS DOUBLE) AS centroids_x,
           try_cast(nullif(field[3], 'NaN') AS DOUBLE) AS centroids_y,
           try_cast(nullif(field[4], 'NaN') AS DOUBLE) AS aspect_ratio,
           try_cast(nullif(field[5], 'NaN') AS DOUBLE) AS area,
           try_cast(split_part(field[6], '.', 1) AS BIGINT) AS frames,
           try_cast(nullif(field[7], 'NaN') AS DOUBLE) AS scores,
           field[8] AS counted, field[9] AS ground_truth
    FROM ({_UPLOAD_FIELDS})
    WHERE line_no > 0
      AND upload_id IN (SELECT upload_id FROM ({VALIDATE_CSV_UPLOADS}) WHERE status = 'ok')
"""

INGEST_CSV_FOLDER = f"SELECT * EXCLUDE (upload_id) FROM ({UPLOADED_DETECTIONS})"

WAITING_FILES = """
    SELECT file_name AS source_file, arrived_at,
           arrived_at::DATE + (arrived_at::TIME > TIME '02:00:00')::INT AS check_date
    FROM folder_listing
    WHERE folder = 'pending' AND file_name LIKE '%.csv' AND file_name NOT LIKE '.%'
"""

BATCH_READINESS = f"""
    SELECT count(*) AS n_files,
           count(*) FILTER (source_file NOT IN (SELECT source_file FROM pending_detections))
               AS n_without_rows,
           count(*) FILTER (
               source_file IN (SELECT file_name FROM folder_listing WHERE folder = 'history')
           ) AS n_replacing,
           count(*) >= 15 AS ready,
           list_sort(list(arrived_at))[15] AS ready_since
    FROM ({WAITING_FILES})
"""

BUILD_TRAINING_CORPUS = """
    SELECT source_file, row_seq, 'pending' AS origin, * EXCLUDE (source_file, row_seq)
    FROM pending_detections
    UNION ALL
    SELECT source_file, row_seq, 'history', * EXCLUDE (source_file, row_seq)
    FROM history_detections
    WHERE source_file NOT IN (SELECT source_file FROM pending_detections)
"""

RECORDING_NAME_COLLISIONS = f"""
    WITH tracks AS (
        SELECT DISTINCT split_part(source_file, '.', 1) AS name, source_file, object_id
        FROM ({BUILD_TRAINING_CORPUS})
    )
    SELECT name, count(DISTINCT source_file) AS n_files, count(object_id) AS n_tracks,
           count(DISTINCT object_id) AS n_objects,
           count(DISTINCT object_id) FILTER (n_uses > 1) AS n_merged_objects
    FROM (SELECT *, count(*) OVER (PARTITION BY name, object_id) AS n_uses FROM tracks)
    GROUP BY name HAVING n_files > 1
"""

SUPERSEDED_RECORDING_CHANGES = """
    WITH both_copies AS (
        SELECT *, false AS is_new FROM history_detections
        WHERE source_file IN (SELECT source_file FROM pending_detections)
        UNION ALL
        SELECT *, true FROM pending_detections
        WHERE source_file IN (SELECT source_file FROM history_detections)
    ), labelled AS (
        SELECT *, coalesce(ground_truth, '') NOT IN ('False Positive', '0', '0.0') AS is_true
        FROM both_copies WHERE object_id IS NOT NULL
    ), sizes AS (
        SELECT source_file, object_id,
               count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
               count(*) FILTER (NOT is_new AND is_true) AS old_true_rows,
               count(*) FILTER (is_new AND is_true) AS new_true_rows
        FROM labelled GROUP BY ALL
    )
    SELECT source_file, object_id,
           CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'deleted'
                WHEN old_rows <> new_rows THEN 'resized' ELSE 'relabelled' END AS change_kind,
           old_rows, new_rows, old_true_rows, new_true_rows
    FROM sizes WHERE old_rows <> new_rows OR old_true_rows <> new_true_rows
"""

ARCHIVE_PENDING_BATCH = f"""
    SELECT source_file,
           CASE WHEN origin = 'history' THEN 'kept' WHEN n_before IS NULL THEN 'added'
                ELSE 'replaced' END AS action,
           count(*) AS n_rows, count(DISTINCT object_id) AS n_tracks, max(frames) AS last_frame,
           coalesce(n_before, 0) AS n_rows_before
    FROM ({BUILD_TRAINING_CORPUS})
    LEFT JOIN (SELECT source_file, count(*) AS n_before FROM history_detections GROUP BY ALL)
        USING (source_file)
    GROUP BY source_file, origin, n_before
"""
