WITH leads AS (
    SELECT min(answer_value) FILTER (question_ref = 'q02_mail') AS email,
        substring(min(answer_value) FILTER (question_ref = 'q03_tel'), 2, 100) AS phone,
        landing_id, submitted_at_ts,
        min(answer_value) FILTER (question_ref = 'q01_who') AS name,
        min(answer_value) FILTER (question_ref = 'q14_earnings') AS annual_income,
        min(answer_value) FILTER (question_ref = 'q15_budget') AS available_funding,
        regexp_extract_all(query, '(?:^|&)utm_source=([^&]*)', 1)[1] AS utm_source
    FROM {{answer_elements}}
    GROUP BY response_no, landing_id, submitted_at_ts, query
)
SELECT * FROM leads
QUALIFY row_number() OVER (
    PARTITION BY email, phone
    ORDER BY submitted_at_ts DESC, landing_id DESC, name DESC, annual_income DESC,
        available_funding DESC, utm_source DESC) = 1
