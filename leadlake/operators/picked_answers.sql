-- The distinct answers to choice and yes/no questions.
SELECT DISTINCT landing_id, question_ref, answer_value FROM form_answers
WHERE answer_type IN ('choice', 'boolean')
    AND landing_id IS NOT NULL AND question_ref IS NOT NULL AND answer_value IS NOT NULL
