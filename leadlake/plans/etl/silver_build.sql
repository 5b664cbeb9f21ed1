WITH bronze_responses AS {{bronze_csv_roundtrip}},
bronze_questions AS (SELECT nullif(COLUMNS(*), '') FROM bronze_questions),
-- One row with the figures of each column, so that an empty table is described too.
answers AS (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {{silver_answers}}
), submissions AS (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {{silver_submissions}}
), questions AS (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {{silver_questions}}
), figures AS (
    SELECT 'form_answers_f' AS table_name, * FROM (UNPIVOT answers ON COLUMNS(*))
    UNION ALL SELECT 'form_submissions_f', * FROM (UNPIVOT submissions ON COLUMNS(*))
    UNION ALL SELECT 'form_questions_d', * FROM (UNPIVOT questions ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
    value[3] AS distinct_count
FROM figures
