WITH sides AS (
    SELECT * EXCLUDE (place, landed_at), landed_at >= '2024-07-01' AS is_staged
    FROM ranked_batch_claims
    QUALIFY row_number() OVER (PARTITION BY claim_id, is_staged ORDER BY place) = 1
),
outcomes AS (
    SELECT claim_id, CASE
        WHEN kept.is_staged IS NULL THEN 'INSERTED'
        WHEN staged.is_staged IS NULL THEN 'UNTOUCHED'
        WHEN staged.ingest_timestamp > kept.ingest_timestamp OR kept.ingest_timestamp IS NULL
            THEN 'UPDATED'
        ELSE 'KEPT'
    END AS outcome
    FROM (FROM sides WHERE NOT is_staged) kept
    FULL JOIN (FROM sides WHERE is_staged) staged USING (claim_id)
)
SELECT * EXCLUDE (is_staged)
FROM sides JOIN outcomes USING (claim_id)
WHERE is_staged = (outcome IN ('INSERTED', 'UPDATED'))
