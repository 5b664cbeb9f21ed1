SELECT annual_income, count(*) AS leads, count(budget) AS with_budget, avg(budget) AS mean_budget,
    p25, p50, p75, count(*) FILTER (budget > p75 + 1.5 * (p75 - p25)) AS outliers
FROM (
    SELECT annual_income, budget,
        quantile_cont(budget, 0.25) OVER band AS p25,
        quantile_cont(budget, 0.5) OVER band AS p50,
        quantile_cont(budget, 0.75) OVER band AS p75
    FROM {{lead_budgets}}
    WINDOW band AS (PARTITION BY annual_income))
GROUP BY annual_income, p25, p50, p75
