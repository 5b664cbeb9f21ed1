-- The finished submissions that name a person, numbered per person as step.
SELECT *, row_number() OVER (PARTITION BY person ORDER BY submitted_at_ts, landing_id) AS step
FROM {{person_visits}}
WHERE submitted_at_ts IS NOT NULL
