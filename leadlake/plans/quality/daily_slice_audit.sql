WITH items AS (
    SELECT run_date, item ->> '$.landing_id' AS landing_id,
        item ->> '$.submitted_at' AS submitted_at,
        if(regexp_full_match(submitted_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ'),
            TRY_CAST(submitted_at AS TIMESTAMP)::DATE, NULL) AS day
    FROM {{page_items}}
)
SELECT run_date, count(*) AS items,
    count(*) FILTER (day = run_date - 1) AS in_window,
    count(*) FILTER (day < run_date - 1) AS before_window,
    count(*) FILTER (day >= run_date) AS after_window,
    count(*) FILTER (day IS NULL) AS undated,
    count(*) FILTER (day <> run_date - 1 AND NOT EXISTS (
        FROM items loaded
        WHERE loaded.day = loaded.run_date - 1 AND loaded.landing_id = items.landing_id
            AND loaded.submitted_at = items.submitted_at)) AS never_loaded
FROM items
GROUP BY run_date
