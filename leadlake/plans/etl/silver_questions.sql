SELECT question_id, question_ref, question_title, question_required, question_type,
    TRY_CAST(question_properties AS JSON) ->> '$.description' AS question_description,
    -- Keywords and the short title that each gives, in order of precedence.
    CASE
        WHEN wording LIKE '%name%' THEN 'name'
        WHEN wording LIKE '%email%' THEN 'email'
        WHEN wording LIKE '%phone%' THEN 'phone'
        WHEN regexp_matches(wording, 'citizen|resident') THEN 'is_us_citizen'
        WHEN wording LIKE '%region%' THEN 'region'
        WHEN wording LIKE '%state%' THEN 'state'
        WHEN regexp_matches(wording, 'province|territory') THEN 'province'
        WHEN wording LIKE '%country%' AND wording LIKE '%other%' THEN 'country_other'
        WHEN wording LIKE '%country%' THEN 'country'
        WHEN wording LIKE '%city%' THEN 'city'
        WHEN wording LIKE '%location%' THEN 'location'
        WHEN regexp_matches(wording, 'career|education') THEN 'career_status'
        WHEN wording LIKE '%employment%' THEN 'employment_status'
        WHEN wording LIKE '%income%' THEN 'annual_income'
        WHEN wording LIKE '%funding%' THEN 'available_funding'
        WHEN wording LIKE '%refer%' THEN 'is_referred'
        WHEN wording LIKE '%congrat%' THEN 'congratulations'
        ELSE question_title
    END AS question_title_short
FROM (SELECT *, lower(question_title) AS wording FROM bronze_questions)
