WITH visits AS (
    SELECT is_finished,
        list_filter(list_transform(elements, lambda answer: answer ->> '$.field.ref'),
            lambda ref: ref IS NOT NULL) AS refs
    FROM {{latest_visits}}
)
SELECT question_ref, count(*) AS reached,
    count(*) FILTER (NOT is_finished AND refs[-1] = question_ref) AS stopped,
    stopped / reached AS stop_rate
FROM (SELECT *, unnest(list_distinct(refs)) AS question_ref FROM visits)
GROUP BY question_ref
