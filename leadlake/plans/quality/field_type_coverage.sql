WITH declared AS (
    SELECT question_id, min(question_type) AS declared_type
    FROM bronze_questions WHERE question_type <> '[]' GROUP BY question_id
), typed AS (
    SELECT *, answer ->> '$.field.type' AS field_type FROM {{answer_elements}}
)
SELECT field_type, answer_type, declared_type,
    count(*) AS answers,
    count(*) FILTER (answer_value IS NULL) AS without_value,
    count(DISTINCT question_id) AS questions,
    CASE WHEN field_type = declared_type THEN 'agrees'
         WHEN field_type <> declared_type THEN 'differs' ELSE 'unknown' END AS status
FROM typed LEFT JOIN declared USING (question_id)
GROUP BY field_type, answer_type, declared_type
