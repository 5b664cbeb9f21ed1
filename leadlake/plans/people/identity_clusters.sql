WITH RECURSIVE contacts AS (
    SELECT DISTINCT landing_id, question_ref,
        if(question_ref = 'q02_mail', lower(trim(answer_value, ' ')),
            regexp_replace(answer_value, '[^0-9]', '', 'g')) AS contact
    FROM form_answers
    WHERE landing_id IS NOT NULL AND question_ref IN ('q02_mail', 'q03_tel')
        AND contact NOT IN ('', 'none@none.example', '99900000000')
), links AS (
    SELECT DISTINCT a.landing_id AS member, b.landing_id AS neighbour
    FROM contacts a JOIN contacts b USING (question_ref, contact)
), reachable(landing_id, member) AS (
    SELECT landing_id, landing_id FROM form_answers WHERE landing_id IS NOT NULL
    UNION SELECT landing_id, neighbour FROM reachable JOIN links USING (member)
)
SELECT landing_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY landing_id
