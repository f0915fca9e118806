WITH checked AS (
    SELECT feed, errors FROM checked_claims
    UNION ALL SELECT 'members', errors FROM checked_members
    UNION ALL SELECT 'providers', errors FROM checked_providers
    UNION ALL SELECT 'diagnosis_ref', errors FROM checked_diagnoses
),
rules (feed, error_code) AS (
    SELECT feed, unnest([
        'INVALID_AMOUNT', 'INVALID_STATUS', 'MISSING_MEMBERID', 'MISSING_PROVIDERID',
        'MISSING_ICD10_CODES', 'MISSING_CPT_CODES', 'MISSING_CLAIMID'
    ])
    FROM unnest(['claims_batch', 'claims_stream']) feeds (feed)
    UNION ALL SELECT 'claims_batch', 'SERVICE_AFTER_CLAIM_DATE'
    UNION ALL SELECT 'members', unnest([
        'MISSING_MEMBERID', 'INVALID_DOB', 'INVALID_EMAIL', 'INVALID_EFFECTIVE_DATE', 'INVALID_GENDER'
    ])
    UNION ALL SELECT 'providers', unnest([
        'MISSING_PROVIDERID', 'MISSING_NAME', 'INVALID_TIN', 'MISSING_SPECIALTY', 'INCOMPLETE_LOCATION'
    ])
    UNION ALL SELECT 'diagnosis_ref', unnest(['INVALID_CODE_PATTERN', 'MISSING_DESCRIPTION'])
)
SELECT feed, error_code, count(errors) AS checked_rows,
    count(*) FILTER (list_contains(errors, error_code)) AS failed_rows,
    count(*) FILTER (errors = [error_code]) AS sole_cause_rows,
    failed_rows / nullif(checked_rows, 0) AS failure_rate
FROM rules LEFT JOIN checked USING (feed)
GROUP BY feed, error_code
