WITH form_answers AS {{silver_answers}}, form_submissions AS {{silver_submissions}}
SELECT * FROM {{gold_build}}
