WITH weeks AS (
    SELECT person, date_trunc('week', submitted_date)::DATE AS week,
        min(week) OVER (PARTITION BY person) AS cohort_week
    FROM {{person_submissions}}
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT person) AS people,
    cohort_size, people / cohort_size AS share
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT person) AS cohort_size FROM weeks GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
