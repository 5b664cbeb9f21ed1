WITH lags AS (
    SELECT *, floor((epoch_us(ingested_at_ts) - epoch_us(submitted_at_ts)) / 1e6)::BIGINT AS seconds
    FROM {{distinct_submissions}} WHERE seconds IS NOT NULL
)
SELECT submitted_date, count(*) AS submissions, avg(seconds) AS mean_lag_seconds,
    max(seconds) AS max_lag_seconds,
    count(*) FILTER (timezone('UTC', ingested_at_ts)::DATE >= submitted_date + 2) AS late,
    count(*) FILTER (landing_id IN (
        SELECT landing_id FROM form_submissions
        GROUP BY landing_id HAVING count(DISTINCT ingested_at_ts) > 1)) AS reingested
FROM lags
GROUP BY submitted_date
