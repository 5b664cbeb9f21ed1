WITH both_sides AS (
    SELECT *, true AS is_stored FROM form_submissions
    UNION ALL SELECT *, false FROM {{silver_submissions}}
)
SELECT * EXCLUDE (is_stored),
    CASE WHEN is_stored THEN 'kept'
         WHEN bool_or(is_stored) OVER (PARTITION BY landing_id) THEN 'updated'
         ELSE 'inserted' END AS action
FROM both_sides
WHERE landing_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY landing_id
    ORDER BY ingested_at_ts DESC, submitted_at_ts DESC, landed_at_ts DESC, form_source DESC,
        utm_source DESC, utm_medium DESC, utm_campaign DESC, is_stored DESC) = 1
