WITH entries AS (
    SELECT utm_source, utm_campaign, spend FROM ad_spend
    QUALIFY row_number() OVER (PARTITION BY ad_id, spend_date ORDER BY reported_at DESC) = 1
    UNION ALL BY NAME
    SELECT utm_source, utm_campaign, status FROM {{booking_last_touch}} WHERE landing_id IS NOT NULL
), totals AS (
    SELECT coalesce(nullif(lower(trim(utm_source, ' ')), ''), '(none)') AS source,
        coalesce(nullif(lower(trim(utm_campaign, ' ')), ''), '(none)') AS campaign,
        coalesce(sum(spend), 0)::DECIMAL(22, 2) AS spend,
        count(status) AS bookings,
        count(*) FILTER (status = 'attended') AS attended
    FROM entries GROUP BY ALL
)
SELECT *,
    spend::DOUBLE / nullif(bookings, 0) AS cost_per_booking,
    spend::DOUBLE / nullif(attended, 0) AS cost_per_attended
FROM totals
