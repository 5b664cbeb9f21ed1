SELECT * FROM (
    SELECT 'answers_without_submission' AS problem, landing_id AS subject, count(*) AS amount
    FROM form_answers ANTI JOIN form_submissions USING (landing_id) GROUP BY landing_id
    UNION ALL
    SELECT 'submission_without_answers', landing_id, count(*)
    FROM form_submissions ANTI JOIN form_answers USING (landing_id) GROUP BY landing_id
    UNION ALL
    SELECT 'repeated_submission', landing_id, count(*)
    FROM form_submissions GROUP BY landing_id HAVING count(*) > 1
    UNION ALL
    SELECT 'conflicting_answers', landing_id, count(question_ref)
    FROM (
        SELECT landing_id, question_ref FROM form_answers
        GROUP BY ALL HAVING count(DISTINCT answer_value) > 1)
    GROUP BY landing_id
    UNION ALL
    SELECT 'unknown_question', question_ref, count(*)
    FROM form_answers ANTI JOIN bronze_questions USING (question_ref) GROUP BY question_ref
    UNION ALL
    SELECT 'null_key', 'form_answers.landing_id', count(*) - count(landing_id) FROM form_answers
    UNION ALL
    SELECT 'null_key', 'form_answers.question_ref', count(*) - count(question_ref) FROM form_answers
    UNION ALL
    SELECT 'null_key', 'form_submissions.landing_id', count(*) - count(landing_id)
    FROM form_submissions
)
WHERE subject IS NOT NULL AND amount > 0
