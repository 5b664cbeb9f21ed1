WITH answers AS (
    SELECT coalesce(nullif(COLUMNS(['annual_income', 'employment_status', 'career_status']), ''),
        '(unknown)')
    FROM {{gold_build}}
)
SELECT annual_income, employment_status, career_status, count(*) AS leads,
    count(*) / (SELECT count(*) FROM answers) AS share
FROM answers
GROUP BY CUBE (annual_income, employment_status, career_status)
HAVING leads > 0
