WITH events AS (
    SELECT DISTINCT landing_id, submitted_at_ts,
        coalesce(nullif(lower(trim(utm_source, ' ')), ''), '(none)') AS source
    FROM form_submissions WHERE landing_id IS NOT NULL AND submitted_at_ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, source, count(*) AS submissions
FROM (
    SELECT source,
        to_timestamp((floor(epoch(submitted_at_ts) / 21600) - unnest(range(4))) * 21600)
            AS window_start
    FROM events)
GROUP BY ALL
