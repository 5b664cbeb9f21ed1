-- One row per answer of the bronze responses, with its value.
-- response_no tells the responses apart.
WITH elements AS (
    SELECT * EXCLUDE (elements, answers, metadata),
        unnest(elements) AS answer, generate_subscripts(elements, 1) AS answer_no
    FROM (SELECT *, row_number() OVER () AS response_no FROM {{parsed_responses}})
), numbers AS (
    SELECT *,
        if(json_type(answer, '$.number') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            TRY_CAST(answer ->> '$.number' AS DOUBLE), NULL) AS number
    FROM elements
)
SELECT *,
    answer ->> '$.field.id' AS question_id,
    answer ->> '$.field.ref' AS question_ref,
    answer ->> '$.type' AS answer_type,
    coalesce(
        answer ->> '$.text',
        answer ->> '$.email',
        CASE WHEN number = 0 OR (abs(number) >= 1e-3 AND abs(number) < 1e7) THEN number::VARCHAR
        ELSE regexp_replace(
            list_filter(
                list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'e', number)),
                lambda text: text::DOUBLE = number)[1],
            'e\+?(-?)0*', 'E\1') END,
        if(json_type(answer, '$.boolean') = 'BOOLEAN', answer ->> '$.boolean', NULL),
        answer ->> '$.date',
        answer ->> '$.phone_number',
        answer ->> '$.file_url',
        answer ->> '$.choice.label',
        answer ->> '$.choice.other') AS answer_value
FROM numbers
