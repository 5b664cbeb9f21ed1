-- The response pages that were answered with a whole JSON object.
SELECT * FROM response_pages
WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
