WITH people AS {{person_submissions}}, calendar AS (
    SELECT unnest(generate_series(min(submitted_date), max(submitted_date), INTERVAL 1 DAY))::DATE
        AS submitted_date
    FROM people
)
SELECT submitted_date, count(person) AS submissions, count(*) FILTER (step = 1) AS new_people,
    count(DISTINCT person) - new_people AS returning_people,
    (sum(new_people) OVER (ORDER BY submitted_date))::BIGINT AS total_people,
    avg(submissions) OVER (ORDER BY submitted_date ROWS 6 PRECEDING) AS mean_7d
FROM calendar LEFT JOIN people USING (submitted_date)
GROUP BY submitted_date
