-- The distinct options of the bronze questions.
SELECT DISTINCT question_id, choice_no,
    choice ->> '$.id' AS choice_id, choice ->> '$.ref' AS choice_ref, choice ->> '$.label' AS label
FROM (
    SELECT question_id, unnest(choices) AS choice, generate_subscripts(choices, 1)::INT AS choice_no
    FROM (
        SELECT question_id, TRY_CAST(question_properties AS JSON) -> '$.choices[*]' AS choices
        FROM bronze_questions))
