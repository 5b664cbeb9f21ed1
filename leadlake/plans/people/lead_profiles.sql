SELECT person, count(DISTINCT landing_id) AS submissions,
    min(submitted_at_ts) AS first_at, max(submitted_at_ts) AS last_at,
    arg_max(answer_value, step) FILTER (question_ref = 'q01_who') AS name,
    arg_max(answer_value, step) FILTER (question_ref = 'q03_tel') AS phone,
    arg_max(answer_value, step) FILTER (question_ref = 'q10_town') AS city,
    arg_max(answer_value, step) FILTER (question_ref = 'q13_work') AS employment_status,
    arg_max(answer_value, step) FILTER (question_ref = 'q14_earnings') AS annual_income,
    arg_max(answer_value, step) FILTER (question_ref = 'q15_budget') AS available_funding,
    arg_min(utm_source, step) FILTER (utm_source <> '') AS first_source,
    arg_max(utm_source, step) FILTER (utm_source <> '') AS last_source
FROM {{person_submissions}}
LEFT JOIN (SELECT * FROM {{smallest_answers}} WHERE answer_value <> '') USING (landing_id)
GROUP BY person
