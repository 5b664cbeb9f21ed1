WITH fates AS (
    SELECT if(landing_id IS NULL, utm_source, min(utm_source) OVER same_id) AS tag,
        CASE
            WHEN landing_id IS NULL THEN 'without_id'
            WHEN row_number() OVER same_id > 1 THEN 'repeated'
            WHEN landing_id IN (SELECT landing_id FROM {{gold_build}}) THEN 'lead'
            WHEN landing_id IN (SELECT landing_id FROM form_answers) THEN 'superseded'
            ELSE 'unanswered'
        END AS fate
    FROM form_submissions
    WINDOW same_id AS (PARTITION BY landing_id)
)
SELECT coalesce(nullif(lower(trim(tag, ' ')), ''), '(none)') AS source,
    count(*) AS stored_rows,
    count(*) FILTER (fate = 'without_id') AS without_id,
    count(*) FILTER (fate = 'repeated') AS repeated,
    count(*) FILTER (fate = 'unanswered') AS unanswered,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'lead') AS leads
FROM fates
GROUP BY ALL
