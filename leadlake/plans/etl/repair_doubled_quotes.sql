SELECT landing_id, answers, trim(replace(answers, '""', '"'), '"') AS repaired,
    len(elements)::INT AS answers_read
FROM {{parsed_responses}}
WHERE repaired <> answers
