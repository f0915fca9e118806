WITH repaired_text AS (
    SELECT * REPLACE (struct_update(
        as_sent,
        amount := nullif(translate(as_sent.amount, '$,', ''), ''),
        status := nullif(trim(as_sent.status, ' '), '')
    ) AS as_sent)
    FROM checked_batch_claims
    WHERE list_has_all(['INVALID_AMOUNT', 'INVALID_STATUS'], errors)
),
repaired AS (
    SELECT * REPLACE (
        try_cast(trim(as_sent.amount, ' ') AS DECIMAL(18, 2)) AS amount,
        upper(as_sent.status) AS status
    )
    FROM repaired_text
),
winners AS (
    SELECT * FROM repaired
    WHERE amount >= 0
        AND (status IS NULL OR status IN ('SUBMITTED', 'PENDING', 'PAID', 'REJECTED', 'APPROVED'))
    QUALIFY row_number() OVER (
        PARTITION BY claim_id
        ORDER BY ingest_timestamp DESC NULLS LAST,
            CASE WHEN ingest_timestamp IS NULL THEN landed_at END DESC, landed_at, as_sent
    ) = 1
)
SELECT claim_id, if(was.amount IS NULL, 'INSERTED', 'UPDATED') AS outcome,
    was.amount AS previous_amount, w.amount, w.status, w.ingest_timestamp
FROM winners w LEFT JOIN current_batch_claims was USING (claim_id)
WHERE (w.amount, w.status, w.ingest_timestamp)
    IS DISTINCT FROM (was.amount, was.status, was.ingest_timestamp)
