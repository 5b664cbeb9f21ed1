-- Each booking in its latest state.
SELECT *, lower(trim(invitee_email, ' ')) AS person FROM call_bookings
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
