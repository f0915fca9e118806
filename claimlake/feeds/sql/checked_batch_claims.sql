-- Every batch claim record, typed, with the rules that it breaks and the text that it came as.
WITH sent AS (
    SELECT nullif(COLUMNS(* EXCLUDE (source_file, landed_at)), '') AS '\0', source_file, landed_at
    FROM claims_batch
),
typed AS (
    SELECT claim_id, member_id, provider_id,
        try_cast(regexp_extract(claim_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS claim_date,
        try_cast(regexp_extract(service_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS service_date,
        try_cast(trim(amount, ' ') AS DECIMAL(18, 2)) AS amount,
        upper(status) AS status,
        string_split(upper(icd10_codes), ';') AS icd10_codes,
        string_split(cpt_codes, ';') AS cpt_codes,
        claim_type, submission_channel, notes,
        CASE WHEN regexp_matches(ingest_timestamp, ':.*[Z+-]')
            THEN make_timestamp(epoch_us(try_cast(trim(ingest_timestamp, ' ') AS TIMESTAMPTZ)))
            ELSE try_cast(trim(ingest_timestamp, ' ') AS TIMESTAMP)
        END AS ingest_timestamp,
        source_file, landed_at, sent AS as_sent
    FROM sent
)
SELECT *, [error FOR error IN [
    CASE WHEN amount IS NULL OR amount < 0 THEN 'INVALID_AMOUNT' END,
    CASE WHEN service_date > claim_date THEN 'SERVICE_AFTER_CLAIM_DATE' END,
    CASE WHEN status NOT IN ('SUBMITTED', 'PENDING', 'PAID', 'REJECTED', 'APPROVED')
        THEN 'INVALID_STATUS' END,
    CASE WHEN member_id IS NULL THEN 'MISSING_MEMBERID' END,
    CASE WHEN provider_id IS NULL THEN 'MISSING_PROVIDERID' END,
    CASE WHEN icd10_codes IS NULL THEN 'MISSING_ICD10_CODES' END,
    CASE WHEN cpt_codes IS NULL THEN 'MISSING_CPT_CODES' END,
    CASE WHEN claim_id IS NULL THEN 'MISSING_CLAIMID' END
] IF error IS NOT NULL] AS errors
FROM typed
