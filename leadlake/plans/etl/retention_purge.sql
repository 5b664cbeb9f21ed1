WITH stored_rows AS (
    SELECT 'form_submissions' AS table_name, 'landing' AS kind, landing_id AS record_id,
        greatest(landed_at_ts, submitted_at_ts) AS active_at
    FROM form_submissions
    UNION ALL SELECT 'form_answers', 'landing', landing_id, NULL FROM form_answers
    UNION ALL SELECT 'leads', 'landing', landing_id, NULL FROM {{gold_build}}
    UNION ALL SELECT 'call_bookings', 'booking', booking_id::VARCHAR, updated_at FROM call_bookings
), people AS (
    SELECT 'landing' AS kind, landing_id AS record_id, lower(trim(answer_value, ' ')) AS person
    FROM {{smallest_answers}} WHERE question_ref = 'q02_mail'
    UNION ALL SELECT 'booking', booking_id::VARCHAR, person FROM {{current_bookings}}
), dated AS (
    SELECT table_name, record_id,
        max(CASE WHEN record_id IS NOT NULL THEN active_at END) OVER (
            PARTITION BY coalesce('person ' || nullif(person, ''), kind || ' ' || record_id)
        ) AS last_active_at
    FROM stored_rows LEFT JOIN people USING (kind, record_id)
)
SELECT table_name, record_id, last_active_at, count(*) AS rows_before,
    count(*) FILTER (last_active_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00') AS rows_after
FROM dated GROUP BY ALL
