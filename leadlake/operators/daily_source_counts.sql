-- Every source's submissions on every date from the first to the last of any source.
WITH finished AS (SELECT * FROM {{distinct_submissions}} WHERE submitted_date IS NOT NULL),
grid AS (
    SELECT source, unnest((
        SELECT generate_series(min(submitted_date), max(submitted_date), INTERVAL 1 DAY)
        FROM finished
    ))::DATE AS submitted_date
    FROM (SELECT DISTINCT source FROM finished)
)
SELECT source, submitted_date, count(landing_id) AS submissions
FROM grid LEFT JOIN finished USING (source, submitted_date)
GROUP BY ALL
