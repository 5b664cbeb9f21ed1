WITH required AS (
    SELECT question_ref FROM bronze_questions WHERE question_ref IS NOT NULL
    GROUP BY question_ref HAVING bool_and(coalesce(question_required, '') = 'True')
), expected AS (
    SELECT DISTINCT landing_id, unnest((SELECT list(question_ref) FROM required)) AS question_ref
    FROM form_submissions WHERE landing_id IS NOT NULL AND submitted_at_ts IS NOT NULL
)
SELECT landing_id, question_ref, if(count(form_answers.landing_id) = 0, 'absent', 'blank') AS reason
FROM expected LEFT JOIN form_answers USING (landing_id, question_ref)
GROUP BY landing_id, question_ref
HAVING count(*) FILTER (trim(answer_value, ' ') <> '') = 0
