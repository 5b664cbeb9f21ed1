WITH good AS {{good_pages}}, used AS (
    SELECT page_id, json_array_length(body, '$.items') AS received,
        TRY_CAST((body -> '$.total_items')::VARCHAR AS DOUBLE) AS announced
    FROM good
    QUALIFY row_number() OVER (
        PARTITION BY form_id, run_date, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT form_id, run_date, count(*) AS requests,
    count(*) FILTER (page_id NOT IN (SELECT page_id FROM good)) AS failed,
    (max(announced) FILTER (announced = floor(announced)))::BIGINT AS announced_items,
    coalesce(sum(received), 0)::BIGINT AS received_items,
    CASE WHEN failed = requests THEN 'failed'
         WHEN received_items < announced_items THEN 'short' ELSE 'complete' END AS status
FROM response_pages LEFT JOIN used USING (page_id)
GROUP BY form_id, run_date
