SELECT nullif(COLUMNS(*), '') FROM bronze_responses
