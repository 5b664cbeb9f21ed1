SELECT employment_status, price, count(*) FILTER (budget >= price) AS can_afford,
    can_afford / count(*) AS share, price * can_afford AS revenue,
    row_number() OVER (PARTITION BY employment_status ORDER BY revenue DESC, price) = 1 AS is_best
FROM (SELECT *, unnest(generate_series(250, 10000, 250))::INT AS price FROM {{lead_budgets}})
WHERE budget IS NOT NULL
GROUP BY employment_status, price
