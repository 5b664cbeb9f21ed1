WITH tagged AS (
    SELECT is_referred,
        coalesce(nullif(lower(trim(utm_source, ' ')), ''), '(none)') AS source,
        coalesce(nullif(lower(trim(utm_medium, ' ')), ''), '(none)') AS medium,
        coalesce(nullif(lower(trim(utm_campaign, ' ')), ''), '(none)') AS campaign
    FROM {{gold_build}}
), counts AS (
    SELECT (3 - grouping(source) - grouping(medium) - grouping(campaign))::INT AS depth,
        source, medium, campaign, count(*) AS leads,
        count(*) FILTER (is_referred = 'true') AS referred_leads
    FROM tagged GROUP BY ROLLUP (source, medium, campaign) HAVING leads > 0
)
SELECT *,
    leads / sum(leads) OVER (
        PARTITION BY depth, if(depth > 1, source, NULL),
            if(depth > 2, medium, NULL)) AS share_of_parent
FROM counts
