SELECT coalesce(request ->> '$.platform', '(unknown)') AS platform,
    coalesce(request ->> '$.browser', '(unknown)') AS browser,
    count(*) AS visits, count(*) FILTER (is_finished) AS finished,
    finished / visits AS completion_rate,
    quantile_cont(seconds, 0.5) FILTER (seconds >= 0) AS median_seconds,
    quantile_cont(seconds, 0.9) FILTER (seconds >= 0) AS p90_seconds
FROM (SELECT *, epoch(submitted_at_ts) - epoch(landed_at_ts) AS seconds FROM {{latest_visits}})
GROUP BY platform, browser
