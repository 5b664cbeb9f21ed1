-- One answer per landing id and ref.
SELECT landing_id, question_ref, min(answer_value) AS answer_value FROM form_answers GROUP BY ALL
