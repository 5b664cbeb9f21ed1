WITH baselines AS (
    SELECT *, sum(submissions) OVER earlier AS total,
        28 * sum(submissions * submissions) OVER earlier - total * total AS spread,
        28 * submissions - total AS excess
    FROM {{daily_source_counts}}
    WINDOW earlier AS (
        PARTITION BY source ORDER BY submitted_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 28
)
SELECT source, submitted_date, submissions, total / 28 AS baseline, sqrt(spread) / 28 AS deviation,
    CASE WHEN excess > 3 * sqrt(spread) AND excess >= 5 * 28 THEN 'spike'
         WHEN -excess > 3 * sqrt(spread) AND -excess >= 5 * 28 THEN 'drop'
         ELSE 'normal' END AS flag
FROM baselines
