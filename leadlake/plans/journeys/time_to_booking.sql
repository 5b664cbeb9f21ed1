WITH starts AS (
    SELECT person, min(submitted_at_ts) AS start FROM {{person_submissions}} GROUP BY person
), people AS (
    SELECT start, min(booked_at) AS first_booked
    FROM starts LEFT JOIN call_bookings
        ON lower(trim(invitee_email, ' ')) = person AND booked_at >= start
    GROUP BY person, start
), endings AS (
    SELECT ((epoch_us(coalesce(first_booked,
        greatest(start, (SELECT max(booked_at) FROM call_bookings))))
            - epoch_us(start)) // 86400000000)::INT AS days,
        count(first_booked) AS booked, count(*) - count(first_booked) AS censored
    FROM people GROUP BY ALL
)
SELECT *, product(1 - booked / at_risk) OVER (ORDER BY days) AS unbooked_share
FROM (
    SELECT days, (sum(booked + censored) OVER (ORDER BY days DESC))::BIGINT AS at_risk, booked,
        censored
    FROM endings)
