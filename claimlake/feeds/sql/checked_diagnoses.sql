-- Every diagnosis row, normalised, with the rules that it breaks.
WITH typed AS (
    SELECT upper(trim(code, ' ')) AS code, trim(description, ' ') AS description,
        source_file, landed_at
    FROM diagnosis_ref
)
SELECT *, [error FOR error IN [
    CASE WHEN code IS NULL OR NOT regexp_full_match(code, '[A-TV-Z][0-9][A-Z0-9](\.[A-Z0-9]{1,4})?')
        THEN 'INVALID_CODE_PATTERN' END,
    CASE WHEN coalesce(description, '') = '' THEN 'MISSING_DESCRIPTION' END
] IF error IS NOT NULL] AS errors
FROM typed
