SELECT question_ref, lower(trim(answer_value, ' ')) AS answer, count(*) AS estimated_rows,
    (sum(estimated_rows) OVER (PARTITION BY question_ref))::BIGINT AS ref_rows
FROM form_answers
WHERE answer_type IN ('text', 'email', 'phone_number') AND question_ref IS NOT NULL AND answer <> ''
GROUP BY question_ref, answer
QUALIFY 100 * estimated_rows >= ref_rows
