WITH leads AS (
    SELECT coalesce(nullif(lower(trim(utm_source, ' ')), ''), '(none)') AS source,
        lower(trim(coalesce(email, ''), ' ')) AS address,
        regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits,
        address LIKE '_%@_%._%' AND address NOT LIKE '%@%@%' AND address NOT LIKE '% %'
            AND address <> 'none@none.example' AS has_email,
        len(digits) BETWEEN 8 AND 15 AND digits <> '99900000000' AS has_phone
    FROM {{gold_build}}
)
SELECT source, count(*) AS leads, count(*) FILTER (has_email) AS usable_email,
    count(*) FILTER (has_phone) AS usable_phone,
    count(*) FILTER (NOT has_email AND NOT has_phone) AS unreachable,
    count(*) FILTER (has_email OR has_phone) / count(*) AS reachable_share
FROM leads
GROUP BY source
