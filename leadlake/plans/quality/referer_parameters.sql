WITH pieces AS (
    SELECT lower(regexp_extract(referer, '^(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^:/?#]*)', 1)) AS host,
        unnest(string_split(query, '&')) AS piece
    FROM {{parsed_responses}}
), parameters AS (
    SELECT host, split_part(piece, '=', 1) AS parameter, piece[len(parameter) + 2:] AS value
    FROM pieces WHERE host <> '' AND piece <> ''
)
SELECT host, parameter, count(*) AS occurrences, count(*) FILTER (value = '') AS empty_values,
    count(DISTINCT nullif(value, '')) AS distinct_values,
    parameter IN ('form-source', 'utm_source', 'utm_medium', 'utm_campaign') AS is_tracked
FROM parameters
GROUP BY host, parameter
