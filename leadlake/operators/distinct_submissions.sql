-- One row per landing id, with each column's smallest value.
SELECT *,
    coalesce(nullif(lower(trim(utm_source, ' ')), ''), '(none)') AS source,
    timezone('UTC', submitted_at_ts)::DATE AS submitted_date
FROM (
    SELECT landing_id, min(COLUMNS(* EXCLUDE (landing_id)))
    FROM form_submissions WHERE landing_id IS NOT NULL GROUP BY landing_id)
