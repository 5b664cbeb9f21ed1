-- The later submissions that booking_propensity scores, and whether a booking followed.
SELECT landing_id, EXISTS (
    FROM call_bookings
    WHERE lower(trim(invitee_email, ' ')) = person
        AND booked_at BETWEEN submitted_at_ts AND submitted_at_ts + INTERVAL 336 HOUR) AS booked
FROM {{person_submissions}}
WHERE submitted_date >= DATE '2025-07-01'
