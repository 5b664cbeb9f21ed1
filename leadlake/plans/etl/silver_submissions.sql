SELECT landing_id, landed_at_ts, submitted_at_ts, ingested_at_ts,
    regexp_extract_all(query, '(?:^|&)form-source=([^&]*)', 1)[1] AS form_source,
    regexp_extract_all(query, '(?:^|&)utm_source=([^&]*)', 1)[1] AS utm_source,
    regexp_extract_all(query, '(?:^|&)utm_medium=([^&]*)', 1)[1] AS utm_medium,
    regexp_extract_all(query, '(?:^|&)utm_campaign=([^&]*)', 1)[1] AS utm_campaign
FROM {{parsed_responses}}
