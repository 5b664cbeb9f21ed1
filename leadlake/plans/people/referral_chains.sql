WITH RECURSIVE mentions AS (
    SELECT lower(trim(min(answer_value) FILTER (question_ref = 'q02_mail'), ' ')) AS person,
        lower(trim(min(answer_value) FILTER (question_ref = 'q17_told_by'), ' ')) AS named
    FROM form_answers WHERE landing_id IS NOT NULL GROUP BY landing_id HAVING person <> ''
), submitters AS (
    SELECT person, min(named) FILTER (named NOT IN ('', person)) AS referrer
    FROM mentions GROUP BY person
), people AS (
    SELECT * FROM submitters
    UNION SELECT referrer, NULL
    FROM submitters WHERE referrer NOT IN (SELECT person FROM submitters)
), trees(person, root, depth) AS (
    SELECT person, person, 0 FROM people WHERE referrer IS NULL
    UNION ALL
    SELECT people.person, root, depth + 1 FROM people JOIN trees ON people.referrer = trees.person
)
SELECT * FROM people
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root) AS tree_size FROM trees) USING (person)
