WITH fetches AS (
    SELECT form_id, run_date, json_extract(body, '$.fields[*]') AS fields FROM {{good_definitions}}
    QUALIFY row_number() OVER (PARTITION BY form_id, run_date
        ORDER BY fetched_at DESC, fetch_id DESC) = 1
), snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY form_id ORDER BY run_date) AS snapshot_no FROM fetches
), states AS (
    SELECT form_id, run_date, snapshot_no,
        field ->> '$.id' AS question_id,
        field ->> '$.title' AS question_title,
        field ->> '$.ref' AS question_ref,
        field ->> '$.type' AS question_type,
        coalesce((field -> '$.validations.required')::VARCHAR = 'true', false) AS is_required
    FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no
        FROM snapshots)
    WHERE question_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY form_id, run_date, question_id ORDER BY field_no) = 1
), islands AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY form_id, question_id, question_title, question_ref, question_type, is_required
        ORDER BY snapshot_no) AS island
    FROM states
), runs AS (
    SELECT * EXCLUDE (run_date, snapshot_no), min(run_date) AS valid_from,
        max(snapshot_no) + 1 AS snapshot_no
    FROM islands GROUP BY ALL
)
SELECT form_id, question_id,
    row_number() OVER (PARTITION BY form_id, question_id ORDER BY valid_from)::INT AS version,
    question_title, question_ref, question_type, is_required, valid_from, run_date AS valid_to
FROM runs LEFT JOIN snapshots USING (form_id, snapshot_no)
