WITH events AS (
    SELECT DISTINCT request ->> '$.network_id' AS network_id, landing_id, submitted_at_ts
    FROM {{parsed_responses}} WHERE network_id <> '' AND submitted_at_ts IS NOT NULL
), gaps AS (
    SELECT *, epoch(submitted_at_ts)
        - lag(epoch(submitted_at_ts)) OVER (PARTITION BY network_id ORDER BY submitted_at_ts) AS gap
    FROM events
), sessions AS (
    SELECT *,
        count(*) FILTER (gap > 1800) OVER (PARTITION BY network_id
            ORDER BY submitted_at_ts) AS session
    FROM gaps
)
SELECT network_id, min(submitted_at_ts) AS first_at, max(submitted_at_ts) AS last_at,
    count(*) AS submissions
FROM sessions
GROUP BY network_id, session
HAVING submissions >= 3
