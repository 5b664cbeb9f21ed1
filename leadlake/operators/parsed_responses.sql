-- The bronze responses with their times, their metadata as request and their answers as elements.
WITH candidates AS (
    SELECT *,
        list_filter(
            [TRY_CAST(answers AS JSON), TRY_CAST(trim(replace(answers, '""', '"'), '"') AS JSON)],
            lambda text: json_type(text) IN ('ARRAY', 'OBJECT'))[1] AS document,
        TRY_CAST(array_to_string(list_transform(
            regexp_extract_all(metadata, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|[^''"]+|[''"]'),
            lambda token: CASE
                WHEN token LIKE '"%' THEN token
                WHEN token LIKE '''%''' THEN
                    '"' || replace(replace(token[2:-2], '\''', ''''), '"', '\"') || '"'
                ELSE replace(replace(replace(
                    token, 'None', 'null'), 'True', 'true'), 'False', 'false')
            END), '') AS JSON) AS metadata_json
    FROM bronze_responses
), parsed AS (
    SELECT * EXCLUDE (document, metadata_json),
        if(json_type(document) = 'OBJECT', [document], json_extract(document, '$[*]')) AS elements,
        if(json_type(metadata_json) = 'OBJECT', metadata_json, NULL) AS request,
        json_extract_string(request, '$.referer') AS referer
    FROM candidates
)
SELECT *,
    if(regexp_full_match(landed_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ'),
        TRY_CAST(landed_at AS TIMESTAMPTZ), NULL) AS landed_at_ts,
    if(regexp_full_match(submitted_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ'),
        TRY_CAST(submitted_at AS TIMESTAMPTZ), NULL) AS submitted_at_ts,
    if(regexp_full_match(ingested_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'),
        TRY_CAST(ingested_at || 'Z' AS TIMESTAMPTZ), NULL) AS ingested_at_ts,
    if(regexp_full_match(referer, '([^\s{}|"<>\\^`%]|%[0-9a-fA-F]{2})*'),
        regexp_extract(referer, '^[^?#]*\?([^#]*)', 1), NULL) AS query
FROM parsed
