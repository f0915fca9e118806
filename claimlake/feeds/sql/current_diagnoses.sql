SELECT code, description, source_file
FROM checked_diagnoses
WHERE len(errors) = 0
QUALIFY row_number() OVER (PARTITION BY code ORDER BY landed_at DESC, description, source_file) = 1
