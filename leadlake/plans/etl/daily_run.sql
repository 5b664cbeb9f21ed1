WITH today AS (SELECT max(run_date) AS run_date FROM response_pages),
form_definitions AS (SELECT * FROM form_definitions WHERE run_date <= (FROM today)),
bronze_questions AS (SELECT nullif(COLUMNS('question_.*'), '') FROM {{extract_questions}}),
bronze_responses AS (
    SELECT nullif(COLUMNS(* EXCLUDE (run_date)), '')
    FROM {{daily_slice}} WHERE run_date = (FROM today)
)
SELECT (FROM today) AS run_date, * FROM {{full_refresh}}
