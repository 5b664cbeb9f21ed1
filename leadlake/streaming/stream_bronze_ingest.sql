-- Holds for pages that arrive in one batch or in the order fetched: the first copy is kept.
SELECT form_id, items.* EXCLUDE (page_id, item_no, run_date)
FROM {{extract_submissions}} items JOIN response_pages USING (page_id)
QUALIFY row_number() OVER (
    PARTITION BY form_id, landing_id, landed_at, submitted_at
    ORDER BY ingested_at, page_id, item_no) = 1
