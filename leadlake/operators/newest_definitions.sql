-- Each form's latest successful fetch.
SELECT * FROM {{good_definitions}}
QUALIFY row_number() OVER (
    PARTITION BY form_id ORDER BY run_date DESC, fetched_at DESC, fetch_id DESC) = 1
