-- Every claim event line, typed, with the rules that it breaks.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json::JSON END AS event FROM claims_stream
),
typed AS (
    SELECT event ->> 'ClaimID' AS claim_id,
        event ->> 'MemberID' AS member_id,
        event ->> 'ProviderID' AS provider_id,
        try_cast(regexp_extract(event ->> 'ClaimDate', '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
            AS claim_date,
        CASE WHEN json_type(event, '$.Amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(event ->> 'Amount' AS DECIMAL(18, 2))
        END AS amount,
        upper(event ->> 'Status') AS status,
        string_split(event ->> 'ICD10Codes', ';') AS icd10_codes,
        string_split(event ->> 'CPTCodes', ';') AS cpt_codes,
        CASE WHEN regexp_matches(event ->> 'EventTimestamp', ':.*[Z+-]')
            THEN make_timestamp(epoch_us(try_cast(event ->> 'EventTimestamp' AS TIMESTAMPTZ)))
            ELSE try_cast(event ->> 'EventTimestamp' AS TIMESTAMP)
        END AS event_timestamp,
        source_file, landed_at, raw_json
    FROM parsed
)
SELECT *, [error FOR error IN [
    CASE WHEN amount IS NULL OR amount < 0 THEN 'INVALID_AMOUNT' END,
    CASE WHEN status NOT IN ('SUBMITTED', 'PENDING', 'PAID', 'REJECTED', 'APPROVED')
        THEN 'INVALID_STATUS' END,
    CASE WHEN member_id IS NULL THEN 'MISSING_MEMBERID' END,
    CASE WHEN provider_id IS NULL THEN 'MISSING_PROVIDERID' END,
    CASE WHEN icd10_codes IS NULL THEN 'MISSING_ICD10_CODES' END,
    CASE WHEN cpt_codes IS NULL THEN 'MISSING_CPT_CODES' END,
    CASE WHEN claim_id IS NULL THEN 'MISSING_CLAIMID' END
] IF error IS NOT NULL] AS errors
FROM typed
