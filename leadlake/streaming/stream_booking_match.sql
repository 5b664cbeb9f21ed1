WITH leads AS (
    SELECT DISTINCT landing_id, submitted_at_ts, lower(trim(min(answer_value), ' ')) AS person
    FROM {{answer_elements}}
    WHERE question_ref = 'q02_mail' AND landing_id IS NOT NULL AND submitted_at_ts IS NOT NULL
    GROUP BY response_no, landing_id, submitted_at_ts
    HAVING person <> ''
), calls AS (
    SELECT DISTINCT booking_id, booked_at, lower(trim(invitee_email, ' ')) AS invitee
    FROM call_bookings
)
SELECT leads.*, booking_id, booked_at
FROM leads LEFT JOIN calls
    ON invitee = person AND booked_at BETWEEN submitted_at_ts AND submitted_at_ts + INTERVAL 72 HOUR
