WITH addresses AS (
    SELECT lower(trim(answer_value, ' ')) AS email, count(DISTINCT landing_id) AS submissions
    FROM form_answers
    WHERE question_ref = 'q02_mail' AND landing_id IS NOT NULL AND email <> ''
    GROUP BY email
), deletions AS (
    SELECT email, place, left(email, place - 1) || substring(email, place + 1) AS rest
    FROM (SELECT email, unnest(generate_series(1, len(email))) AS place FROM addresses)
), pairs AS (
    SELECT a.email AS email_a, b.email AS email_b
    FROM deletions a JOIN deletions b USING (place, rest) WHERE a.email < b.email
    UNION
    SELECT least(email, rest), greatest(email, rest)
    FROM deletions WHERE rest IN (SELECT email FROM addresses)
)
SELECT email_a, email_b, a.submissions AS submissions_a, b.submissions AS submissions_b,
    CASE sign(submissions_a - submissions_b) WHEN 1 THEN email_a
        WHEN -1 THEN email_b END AS likely_email
FROM pairs JOIN addresses a ON a.email = email_a JOIN addresses b ON b.email = email_b
