-- The sorted durations whose quantiles approx_completion_quantiles estimates.
SELECT source, list(seconds ORDER BY seconds) AS durations
FROM (
    SELECT source, floor((epoch_us(submitted_at_ts) - epoch_us(landed_at_ts)) / 1e6)::BIGINT
        AS seconds
    FROM {{distinct_submissions}} WHERE seconds >= 0)
GROUP BY ROLLUP (source)
HAVING count(*) > 0
