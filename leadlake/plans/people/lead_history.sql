WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY person, question_ref ORDER BY step)
        - row_number() OVER (PARTITION BY person, question_ref, answer_value
            ORDER BY step) AS island
    FROM {{person_submissions}} JOIN {{smallest_answers}} USING (landing_id)
    WHERE question_ref IN ('q13_work', 'q14_earnings') AND answer_value IS NOT NULL
), runs AS (
    SELECT person, question_ref, answer_value, count(*) AS submissions,
        min(submitted_at_ts) AS valid_from, min(step) AS first_step
    FROM islands GROUP BY person, question_ref, answer_value, island
)
SELECT person, question_ref, (row_number() OVER in_time)::INT AS version, answer_value, submissions,
    valid_from, lead(valid_from) OVER in_time AS valid_to
FROM runs
WINDOW in_time AS (PARTITION BY person, question_ref ORDER BY first_step)
