WITH entries AS (
    SELECT timezone('UTC', ingested_at_ts)::DATE AS seen, unnest(json_keys(answer)) AS key_name,
        unnest(json_type(answer, '$.*')) AS found
    FROM {{answer_elements}} WHERE json_type(answer) = 'OBJECT'
)
SELECT key_name,
    CASE WHEN found = 'VARCHAR' THEN 'string'
         WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(found) END AS json_type,
    count(*) AS occurrences, min(seen) AS first_seen, max(seen) AS last_seen,
    CASE WHEN declared IS NULL THEN 'unknown_key'
         WHEN json_type IN (declared, 'null') THEN 'ok' ELSE 'wrong_type' END AS status
FROM (
    SELECT *, CASE
        WHEN key_name IN ('field', 'choice') THEN 'object'
        WHEN key_name IN ('number', 'boolean') THEN key_name
        WHEN key_name IN ('type', 'text', 'email', 'date', 'phone_number', 'file_url') THEN 'string'
    END AS declared
    FROM entries)
GROUP BY key_name, json_type, declared
