WITH bronze_responses AS (
    SELECT items.*, form_id
    FROM {{extract_submissions}} AS items JOIN response_pages USING (page_id)
    WHERE landing_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY form_id, landing_id ORDER BY fetched_at DESC, page_id DESC, item_no DESC) = 1
), landings AS (
    SELECT form_id AS form, timezone('UTC', landed_at_ts)::DATE AS landed_date,
        submitted_at <> '' AS finished,
        list_filter(
            list_transform(coalesce(elements, []), lambda it: json_extract_string(it, '$.field.id')),
            lambda id: id IS NOT NULL) AS asked
    FROM {{parsed_responses}}
), rates AS (
    SELECT form_id, question_id, version, question_title, is_required,
        count(form) AS visits,
        count(*) FILTER (list_contains(asked, question_id)) AS answered,
        count(*) FILTER (finished AND NOT list_contains(asked, question_id)) AS skipped,
        count(*) FILTER (NOT finished AND asked[-1] = question_id) AS stopped,
        answered / nullif(visits, 0) AS answer_rate
    FROM {{question_history}} LEFT JOIN landings ON form = form_id
        AND landed_date >= valid_from AND landed_date < coalesce(valid_to, 'infinity')
    GROUP BY form_id, question_id, version, question_title, is_required
)
SELECT *, lag(answer_rate) OVER (PARTITION BY form_id, question_id ORDER BY version)
    AS previous_rate
FROM rates
