WITH both_sides AS (
    SELECT *, true AS is_stored FROM {{gold_build}}
    UNION ALL SELECT *, false FROM {{full_refresh}}
)
SELECT * EXCLUDE (is_stored),
    CASE WHEN is_stored THEN 'kept'
         WHEN count(*) OVER (PARTITION BY email, phone) = 2 THEN 'updated'
         ELSE 'inserted' END AS action
FROM both_sides
QUALIFY row_number() OVER (PARTITION BY email, phone
    ORDER BY submitted_at_ts DESC, is_stored DESC) = 1
