SELECT *
FROM (
    PIVOT form_answers ON question_ref IN (
        'q01_who', 'q02_mail', 'q03_tel', 'q04_papers', 'q05_land', 'q06_land_text', 'q07_area',
        'q08_district', 'q09_shire', 'q10_town', 'q11_venue', 'q12_stage', 'q13_work',
        'q14_earnings', 'q15_budget', 'q16_told', 'q17_told_by', 'q18_heard', 'q19_topics',
        'q20_goal', 'q21_start', 'q22_hours', 'q23_cv')
    USING min(answer_value) GROUP BY landing_id
)
LEFT JOIN form_submissions USING (landing_id)
