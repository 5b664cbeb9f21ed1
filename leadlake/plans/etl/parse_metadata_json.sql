SELECT landing_id,
    request ->> '$.user_agent' AS user_agent,
    request ->> '$.platform' AS platform,
    referer,
    request ->> '$.network_id' AS network_id,
    request ->> '$.browser' AS browser
FROM {{parsed_responses}}
