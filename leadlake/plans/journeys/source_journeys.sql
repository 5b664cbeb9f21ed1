-- Each person's sources in order and whether they booked: what markov_attribution learns from.
SELECT list(source ORDER BY step) AS sources,
    EXISTS (FROM call_bookings WHERE lower(trim(invitee_email, ' ')) = person) AS booked
FROM {{person_submissions}}
GROUP BY person
