SELECT coalesce(nullif(lower(trim(country_final, ' ')), ''), '(unknown)') AS country,
    coalesce(nullif(lower(trim(coalesce(state, province), ' ')), ''), '(unknown)') AS area,
    count(*) AS leads,
    count(*) FILTER (is_us_citizen = 'true') AS citizens,
    leads / sum(leads) OVER (PARTITION BY country) AS share_of_country,
    leads / sum(leads) OVER () AS share_of_all
FROM {{gold_build}}
GROUP BY country, area
