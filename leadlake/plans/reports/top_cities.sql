WITH counts AS (
    SELECT lower(trim(country_final, ' ')) AS country, trim(city, ' ') AS city, count(*) AS leads
    FROM {{gold_build}} GROUP BY ALL
)
SELECT country, city, (row_number() OVER ranking)::INT AS city_rank, leads,
    sum(leads) OVER ranking / sum(leads) OVER (PARTITION BY country) AS cumulative_share
FROM counts
WHERE country <> '' AND city <> ''
WINDOW ranking AS (PARTITION BY country ORDER BY leads DESC, city)
QUALIFY city_rank <= 10
