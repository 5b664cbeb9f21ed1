SELECT booking_id, status, booked_at, landing_id, utm_source, utm_campaign,
    (epoch_us(booked_at) - epoch_us(submitted_at_ts)) // 1000000 AS wait_seconds
FROM {{current_bookings}} calls
LEFT JOIN {{person_submissions}} touch
    ON touch.person = calls.person AND submitted_at_ts <= booked_at
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY step DESC) = 1
