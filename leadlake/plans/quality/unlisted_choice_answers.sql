WITH offered AS (
    SELECT question_id, list(label) AS labels FROM {{offered_choices}}
    WHERE label IS NOT NULL GROUP BY question_id
)
SELECT question_id, answer_value, count(*) AS answer_rows,
    count(DISTINCT landing_id) AS submissions,
    min(list_min(list_filter(labels, lambda label:
        regexp_replace(lower(label), '[^a-z0-9]', '', 'g')
        = regexp_replace(lower(answer_value), '[^a-z0-9]', '', 'g')))) AS suggested_label
FROM form_answers JOIN offered USING (question_id)
WHERE answer_type = 'choice' AND NOT list_contains(labels, answer_value)
GROUP BY question_id, answer_value
