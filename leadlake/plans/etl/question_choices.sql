SELECT *, (
    SELECT count(DISTINCT landing_id) FROM form_answers
    WHERE answer_type = 'choice' AND question_id = offered.question_id
        AND answer_value = offered.label
) AS picked
FROM {{offered_choices}} offered
