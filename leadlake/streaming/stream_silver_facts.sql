WITH submitted AS (
    SELECT landing_id, count(*) AS submission_rows, max(submitted_at_ts) AS last_submitted_at_ts,
        min(utm_source) AS utm_source
    FROM {{silver_submissions}} GROUP BY landing_id
), answered AS (
    SELECT landing_id, count(*) AS answer_rows, count(answer_value) AS valued_answers
    FROM {{silver_answers}} GROUP BY landing_id
)
SELECT submitted.landing_id, submission_rows, coalesce(answer_rows, 0) AS answer_rows,
    coalesce(valued_answers, 0) AS valued_answers, last_submitted_at_ts, utm_source
FROM submitted LEFT JOIN answered ON submitted.landing_id IS NOT DISTINCT FROM answered.landing_id
