SELECT landing_id, submitted_at, ingested_at,
    concat_ws(',',
        if(coalesce(landing_id, '') = '', 'no_landing_id', NULL),
        if(landed_at_ts IS NULL, 'bad_landed_at', NULL),
        if(submitted_at <> '' AND submitted_at_ts IS NULL, 'bad_submitted_at', NULL),
        if(ingested_at_ts IS NULL, 'bad_ingested_at', NULL),
        if(submitted_at_ts < landed_at_ts, 'time_order', NULL),
        if(request IS NULL, 'bad_metadata', NULL),
        if(elements IS NULL, 'bad_answers', NULL)) AS reasons
FROM {{parsed_responses}}
WHERE reasons <> ''
