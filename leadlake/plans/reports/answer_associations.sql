WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY question_ref, answer_value) AS holders,
        count(DISTINCT landing_id) OVER () AS everyone
    FROM {{picked_answers}}
)
SELECT a.question_ref AS ref_a, a.answer_value AS value_a, b.question_ref AS ref_b,
    b.answer_value AS value_b, count(*) AS together, together / a.holders AS confidence,
    confidence / (b.holders / a.everyone) AS lift
FROM items a JOIN items b ON a.landing_id = b.landing_id AND a.question_ref < b.question_ref
GROUP BY ref_a, value_a, ref_b, value_b, a.holders, b.holders, a.everyone
HAVING 100 * together >= a.everyone
