-- The valid batch rows. Among any deliveries, the row of a claim with the least `place` wins.
SELECT * EXCLUDE (errors, as_sent), row_number() OVER (
    PARTITION BY claim_id
    ORDER BY ingest_timestamp DESC NULLS LAST,
        CASE WHEN ingest_timestamp IS NULL THEN landed_at END DESC, landed_at, as_sent
) AS place
FROM checked_batch_claims
WHERE len(errors) = 0
