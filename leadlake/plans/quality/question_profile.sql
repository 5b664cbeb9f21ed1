WITH triples AS (
    SELECT *, count(*) OVER (PARTITION BY question_ref, answer_value) AS given
    FROM (
        SELECT DISTINCT landing_id, question_ref, answer_value FROM form_answers
        WHERE landing_id IS NOT NULL)
)
SELECT question_ref, count(DISTINCT landing_id) AS submissions,
    count(DISTINCT landing_id) / (SELECT count(DISTINCT landing_id) FROM triples) AS coverage,
    count(*) FILTER (answer_value IS NULL) AS null_values,
    count(*) FILTER (answer_value = '') AS empty_values,
    count(DISTINCT answer_value) AS distinct_values,
    max(len(answer_value))::INT AS max_length,
    any_value(answer_value ORDER BY given DESC, answer_value) AS top_value,
    max(given) FILTER (answer_value IS NOT NULL) AS top_count
FROM triples
GROUP BY question_ref
