SELECT floor((epoch_us(call_at) - epoch_us(booked_at)) / 86400e6)::INT AS days_ahead,
    count(*) AS bookings,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    count(*) FILTER (status = 'attended') AS attended,
    count(*) FILTER (status = 'no_show') AS no_show,
    attended / nullif(cancelled + attended + no_show, 0) AS attendance_rate
FROM {{current_bookings}}
GROUP BY days_ahead
