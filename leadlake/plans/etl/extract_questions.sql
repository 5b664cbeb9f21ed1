WITH fields AS (
    SELECT form_id, unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS field_no
    FROM (SELECT form_id, json_extract(body, '$.fields[*]') AS fields FROM {{newest_definitions}})
)
SELECT form_id, field_no,
    coalesce(field ->> '$.id', '[]') AS question_id,
    coalesce(field ->> '$.title', '[]') AS question_title,
    coalesce(field ->> '$.ref', '[]') AS question_ref,
    coalesce(nullif((field -> '$.properties')::VARCHAR, 'null'), '[]') AS question_properties,
    if((field -> '$.validations.required')::VARCHAR = 'true', 'True', 'False') AS question_required,
    coalesce(field ->> '$.type', '[]') AS question_type
FROM fields
