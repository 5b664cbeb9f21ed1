-- What approx_source_overlap estimates.
WITH audiences AS (SELECT source, list(DISTINCT person) AS people
    FROM {{person_submissions}} GROUP BY ALL)
SELECT a.source AS source_a, b.source AS source_b,
    len(list_distinct(a.people || b.people)) AS either_people,
    len(a.people) + len(b.people) - either_people AS shared_people
FROM audiences a JOIN audiences b ON a.source < b.source
