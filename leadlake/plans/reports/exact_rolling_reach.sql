-- What approx_rolling_reach estimates.
WITH people AS {{person_submissions}}
SELECT *, (
    SELECT count(DISTINCT person) FROM people
    WHERE source = days.source
        AND submitted_date BETWEEN days.submitted_date - 27 AND days.submitted_date
) AS people_28d
FROM (SELECT source, submitted_date, count(*) AS submissions FROM people GROUP BY ALL) days
