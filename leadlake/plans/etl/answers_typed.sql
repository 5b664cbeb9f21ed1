SELECT landing_id, question_ref, answer_type, answer_value,
    if(answer_type = 'number' AND regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(text AS DOUBLE)), TRY_CAST(text AS DOUBLE), NULL) AS number_value,
    if(answer_type = 'boolean' AND text IN ('true', 'false'), text = 'true', NULL) AS boolean_value,
    if(answer_type = 'date' AND regexp_full_match(text, '(?s)\d{4}-\d\d-\d\d(T.*)?'),
        TRY_CAST(text[:10] AS DATE), NULL) AS date_value,
    CASE WHEN answer_value IS NULL THEN 'missing'
         WHEN number_value IS NOT NULL OR boolean_value IS NOT NULL OR date_value IS NOT NULL
             THEN 'ok'
         ELSE 'invalid' END AS status
FROM (SELECT *, trim(answer_value, ' ') AS text FROM form_answers)
WHERE answer_type IN ('number', 'boolean', 'date')
