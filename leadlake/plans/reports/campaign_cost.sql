WITH reports AS (
    SELECT * FROM ad_spend
    QUALIFY row_number() OVER (PARTITION BY ad_id, spend_date ORDER BY reported_at DESC) = 1
), both_sides AS (
    SELECT spend_date AS day, utm_source, utm_campaign, spend, impressions, link_clicks FROM reports
    UNION ALL BY NAME
    SELECT submitted_date AS day, utm_source, utm_campaign, landing_id
    FROM {{distinct_submissions}} WHERE submitted_date IS NOT NULL
)
SELECT date_trunc('week', day)::DATE AS week_start,
    coalesce(nullif(lower(trim(utm_source, ' ')), ''), '(none)') AS source,
    coalesce(nullif(lower(trim(utm_campaign, ' ')), ''), '(none)') AS campaign,
    coalesce(sum(spend), 0)::DECIMAL(22, 2) AS spend,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(link_clicks), 0)::BIGINT AS link_clicks,
    count(landing_id) AS submissions,
    coalesce(sum(spend), 0)::DOUBLE / nullif(submissions, 0) AS cost_per_submission
FROM both_sides
GROUP BY week_start, source, campaign
