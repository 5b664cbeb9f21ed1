-- Every landing id's cleaned answers, paired with each of its submission rows.
WITH wide AS (
    SELECT landing_id,
        min(answer_value) FILTER (column_name = 'name') AS name,
        min(answer_value) FILTER (column_name = 'email') AS email,
        substring(min(answer_value) FILTER (column_name = 'phone'), 2, 100) AS phone,
        min(answer_value) FILTER (column_name = 'is_us_citizen') AS is_us_citizen,
        min(answer_value) FILTER (column_name = 'state') AS state,
        min(answer_value) FILTER (column_name = 'province') AS province,
        array_to_string(list_transform(
            string_split(min(answer_value) FILTER (column_name = 'city'), ' '),
            lambda word: upper(word[1]) || lower(word[2:])), ' ') AS city,
        min(answer_value) FILTER (column_name = 'location') AS location,
        min(answer_value) FILTER (column_name = 'career_status') AS career_status,
        min(answer_value) FILTER (column_name = 'employment_status') AS employment_status,
        min(answer_value) FILTER (column_name = 'annual_income') AS annual_income,
        min(answer_value) FILTER (column_name = 'available_funding') AS available_funding,
        min(answer_value) FILTER (column_name = 'is_referred') AS is_referred,
        coalesce(
            min(answer_value) FILTER (column_name = 'country'),
            min(answer_value) FILTER (column_name = 'country_other'),
            min(answer_value) FILTER (column_name = 'region')) AS country_final
    FROM form_answers
    JOIN {{gold_column_names}} names
        ON names.question_ref = coalesce(form_answers.question_ref, 'null')
    GROUP BY landing_id
)
SELECT wide.* EXCLUDE (country_final), form_submissions.* EXCLUDE (landing_id), country_final
FROM wide LEFT JOIN form_submissions ON wide.landing_id = form_submissions.landing_id
