WITH selections AS (SELECT * FROM {{answer_elements}} WHERE answer_type = 'choices')
SELECT * FROM (
    SELECT landing_id, question_ref, unnest(answer ->> '$.choices.labels[*]') AS label,
        false AS is_other
    FROM selections
    UNION SELECT landing_id, question_ref, answer ->> '$.choices.other', true FROM selections
)
WHERE label IS NOT NULL
