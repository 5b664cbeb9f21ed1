SELECT *,
    row_number() OVER newest_first AS recency_rank,
    first_value(landing_id) OVER newest_first AS kept_landing_id,
    first_value(submitted_at_ts) OVER newest_first AS kept_submitted_at_ts,
    email IS NULL AND phone IS NULL AS no_contact
FROM (
    SELECT landing_id, email, phone, max(submitted_at_ts) AS submitted_at_ts
    FROM {{lead_candidates}} GROUP BY ALL)
WINDOW newest_first AS (PARTITION BY email, phone ORDER BY submitted_at_ts DESC, landing_id DESC)
QUALIFY recency_rank > 1
