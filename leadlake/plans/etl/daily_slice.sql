WITH bronze_responses AS {{extract_submissions}}
SELECT run_date, landing_id, landed_at, submitted_at, ingested_at, metadata, answers
FROM {{parsed_responses}}
WHERE timezone('UTC', submitted_at_ts)::DATE = run_date - 1
