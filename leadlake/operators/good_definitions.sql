-- The form definitions that were answered with a whole JSON object.
SELECT * FROM form_definitions
WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
