-- Each visit as it was ingested last.
SELECT *, coalesce(submitted_at, '') <> '' AS is_finished FROM {{parsed_responses}}
WHERE landing_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY landing_id
    ORDER BY ingested_at DESC, submitted_at DESC, landed_at DESC, metadata DESC, answers DESC) = 1
