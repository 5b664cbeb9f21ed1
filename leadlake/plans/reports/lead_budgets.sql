-- The leads with their budget, if they have a usable one.
SELECT * EXCLUDE (amount),
    if(regexp_full_match(available_funding, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(amount) AND amount >= 0, amount, NULL) AS budget
FROM (SELECT *, TRY_CAST(available_funding AS DOUBLE) AS amount FROM {{gold_build}})
