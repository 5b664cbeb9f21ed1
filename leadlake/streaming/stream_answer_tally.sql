SELECT question_ref, answer_value, question_title, count(*) AS submissions,
    submissions / sum(submissions) OVER (PARTITION BY question_ref) AS share
FROM {{picked_answers}}
LEFT JOIN (
    SELECT question_ref, min(question_title) AS question_title FROM bronze_questions GROUP BY ALL
) USING (question_ref)
GROUP BY question_ref, answer_value, question_title
