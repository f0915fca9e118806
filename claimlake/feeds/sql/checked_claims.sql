-- The rows of both claim feeds, as far as audits need them.
SELECT 'claims_batch' AS feed, claim_id, ingest_timestamp AS sent_at, source_file, landed_at, errors
FROM checked_batch_claims
UNION ALL
SELECT 'claims_stream', claim_id, event_timestamp, source_file, landed_at, errors
FROM checked_claim_events
