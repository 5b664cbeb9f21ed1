SELECT landing_id, question_ref,
    any_value(answer_value ORDER BY answer_no, answer_value) AS first_answer,
    min(answer_value) AS kept_answer
FROM {{answer_elements}}
GROUP BY ALL
