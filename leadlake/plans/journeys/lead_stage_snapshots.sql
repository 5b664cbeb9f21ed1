WITH starts AS (
    SELECT person, min(submitted_at_ts) AS first_at FROM {{person_submissions}} GROUP BY person
), events AS (
    SELECT person, first_at AS instant, 0 AS is_change, 0 AS booking_id, 'submitted' AS stage
    FROM starts
    UNION ALL
    SELECT person, updated_at, 1, booking_id, status
    FROM call_bookings JOIN starts
        ON person = lower(trim(invitee_email, ' ')) AND updated_at >= first_at
), dated AS (
    SELECT *, timezone('UTC', instant)::DATE AS event_date FROM events
), dates AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS snapshot_date
    FROM dated
), held AS (
    SELECT snapshot_date, person, last(stage ORDER BY instant, is_change, booking_id) AS now
    FROM dates JOIN dated ON event_date <= snapshot_date GROUP BY ALL
), compared AS (
    SELECT *, lag(now) OVER (PARTITION BY person ORDER BY snapshot_date) AS earlier FROM held
), entries AS (
    SELECT *, max(if(now IS DISTINCT FROM earlier, snapshot_date, NULL))
        OVER (PARTITION BY person ORDER BY snapshot_date) AS since
    FROM compared
)
SELECT snapshot_date, stage,
    count(*) FILTER (now = stage) AS people,
    count(*) FILTER (now = stage AND since = snapshot_date) AS entered,
    count(*) FILTER (earlier = stage AND now <> stage) AS exited,
    avg(snapshot_date - since) FILTER (now = stage) AS mean_days_in_stage
FROM entries, (SELECT DISTINCT now AS stage FROM held)
GROUP BY ALL
