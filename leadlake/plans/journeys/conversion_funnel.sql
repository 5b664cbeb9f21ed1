WITH people AS (
    SELECT person, first(source ORDER BY landed_at_ts NULLS LAST, landing_id) AS source,
        min(submitted_at_ts) AS finished_at
    FROM {{person_visits}} GROUP BY person
)
SELECT source, count(DISTINCT people.person) AS started,
    count(DISTINCT people.person) FILTER (finished_at IS NOT NULL) AS finished,
    count(DISTINCT calls.person) AS booked,
    count(DISTINCT calls.person) FILTER (status = 'attended') AS attended,
    attended / started AS conversion_rate
FROM people
LEFT JOIN {{current_bookings}} calls ON calls.person = people.person AND booked_at >= finished_at
GROUP BY source
