SELECT landing_id, question_id, question_ref, answer_type, answer_value FROM {{answer_elements}}
