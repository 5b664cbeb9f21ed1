SELECT form_answers.*, question_title, question_type, submitted_date, utm_source, utm_campaign
FROM form_answers
LEFT JOIN (
    SELECT question_id, min(question_title) AS question_title, min(question_type) AS question_type
    FROM bronze_questions GROUP BY question_id
) USING (question_id)
LEFT JOIN {{distinct_submissions}} USING (landing_id)
