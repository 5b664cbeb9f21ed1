-- The submissions that name a person, finished or not.
SELECT * FROM {{distinct_submissions}}
JOIN (
    SELECT landing_id, lower(trim(min(answer_value), ' ')) AS person
    FROM form_answers WHERE question_ref = 'q02_mail' GROUP BY landing_id
) USING (landing_id)
WHERE person <> ''
