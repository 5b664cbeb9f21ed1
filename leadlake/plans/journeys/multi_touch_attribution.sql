WITH touches AS (
    SELECT source, row_number() OVER (PARTITION BY booking_id ORDER BY step) AS touch_no,
        count(*) OVER (PARTITION BY booking_id) AS touches
    FROM {{current_bookings}} JOIN {{person_submissions}} USING (person)
    WHERE submitted_at_ts BETWEEN booked_at - INTERVAL 720 HOUR AND booked_at
)
SELECT source, count(*) FILTER (touch_no = 1) AS first_touch,
    count(*) FILTER (touch_no = touches) AS last_touch, fsum(1 / touches) AS even_credit
FROM touches
GROUP BY source
