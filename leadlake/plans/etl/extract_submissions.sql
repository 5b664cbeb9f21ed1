SELECT page_id, item_no::INT AS item_no, run_date,
    coalesce(item ->> '$.landing_id', '') AS landing_id,
    coalesce(item ->> '$.landed_at', '') AS landed_at,
    coalesce(item ->> '$.submitted_at', '') AS submitted_at,
    strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') AS ingested_at,
    coalesce(nullif((item -> '$.metadata')::VARCHAR, 'null'), '[]') AS metadata,
    coalesce(nullif((item -> '$.answers')::VARCHAR, 'null'), '[]') AS answers
FROM {{page_items}}
