SELECT * FROM {{lead_candidates}}
QUALIFY row_number() OVER (
    PARTITION BY landing_id
    ORDER BY submitted_at_ts DESC, ingested_at_ts DESC, landed_at_ts DESC,
        form_source DESC, utm_source DESC, utm_medium DESC, utm_campaign DESC) = 1
