WITH journeys AS (
    SELECT string_agg(source, ' > ' ORDER BY step)
        FILTER (source IS DISTINCT FROM came_from) AS path,
        count(*) AS steps,
        (epoch_us(max(submitted_at_ts)) - epoch_us(min(submitted_at_ts))) / 3.6e9 AS hours
    FROM (
        SELECT *, lag(source) OVER (PARTITION BY person ORDER BY step) AS came_from
        FROM {{person_submissions}})
    GROUP BY person
)
SELECT path, count(*) AS people, sum(steps)::BIGINT AS submissions, avg(hours) AS mean_span_hours
FROM journeys
GROUP BY path
