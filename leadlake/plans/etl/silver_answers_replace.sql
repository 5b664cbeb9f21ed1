WITH stored AS (SELECT * FROM form_answers WHERE landing_id IS NOT NULL),
batch AS (SELECT * FROM {{silver_answers}} WHERE landing_id IS NOT NULL),
newer AS (
    SELECT landing_id
    FROM {{silver_submissions}} incoming LEFT JOIN form_submissions USING (landing_id)
    GROUP BY landing_id
    HAVING max(incoming.ingested_at_ts)
        > coalesce(max(form_submissions.ingested_at_ts), '-infinity')
), taken AS (
    SELECT * FROM batch
    WHERE landing_id IN (FROM newer) OR landing_id NOT IN (SELECT landing_id FROM stored)
)
SELECT *, 'batch' AS origin FROM taken
UNION SELECT *, 'stored' FROM stored WHERE landing_id NOT IN (SELECT landing_id FROM taken)
