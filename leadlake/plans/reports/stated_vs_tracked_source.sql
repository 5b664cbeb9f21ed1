WITH counts AS (
    SELECT source, lower(trim(answer_value, ' ')) AS stated, count(*) AS submissions
    FROM {{distinct_submissions}} JOIN {{smallest_answers}} USING (landing_id)
    WHERE question_ref = 'q18_heard' AND stated <> ''
    GROUP BY ALL
)
SELECT *, submissions / sum(submissions) OVER (PARTITION BY source) AS share_of_source,
    sum(submissions) OVER (PARTITION BY source) * sum(submissions) OVER (PARTITION BY stated)
        / sum(submissions) OVER () AS expected,
    submissions / expected AS lift
FROM counts
