SELECT landing_id, question_id AS field_id, answer ->> '$.field.type' AS field_type,
    question_ref AS field_ref, answer_type AS type,
    answer ->> '$.text' AS text,
    answer ->> '$.email' AS email,
    number,
    CASE (answer -> '$.boolean')::VARCHAR WHEN 'true' THEN true
        WHEN 'false' THEN false END AS boolean,
    answer ->> '$.date' AS date,
    answer ->> '$.phone_number' AS phone_number,
    answer ->> '$.file_url' AS file_url,
    answer ->> '$.choice.label' AS choice_label,
    answer ->> '$.choice.other' AS choice_other,
    answer_value
FROM {{answer_elements}}
