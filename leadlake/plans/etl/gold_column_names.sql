WITH votes AS (
    SELECT question_ref, question_title_short AS title, count(DISTINCT question_id) AS votes
    FROM {{silver_questions}} WHERE question_title_short <> '' GROUP BY ALL
), titled AS (
    SELECT question_ref, count(title)::INT AS candidates,
        first(title ORDER BY votes DESC, title) AS short_title,
        coalesce(short_title, question_ref) AS base
    FROM (SELECT DISTINCT coalesce(question_ref, 'null') AS question_ref FROM form_answers)
    LEFT JOIN votes USING (question_ref)
    GROUP BY question_ref
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY lower(base) ORDER BY question_ref) + (lower(base) IN (
            'country_final', 'landing_id', 'landed_at_ts', 'submitted_at_ts', 'ingested_at_ts',
            'form_source', 'utm_source', 'utm_medium', 'utm_campaign'))::INT AS number
    FROM titled
)
SELECT question_ref, candidates, short_title,
    if(number = 1, base, base || '_' || number) AS column_name
FROM numbered
