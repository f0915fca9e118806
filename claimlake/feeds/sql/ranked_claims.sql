-- The valid rows of both claim feeds, as far as audits need them.
SELECT 'claims_batch' AS feed, claim_id, provider_id, amount, status, ingest_timestamp AS sent_at,
    source_file, place
FROM ranked_batch_claims
UNION ALL
SELECT 'claims_stream', claim_id, provider_id, amount, status, event_timestamp, source_file, place
FROM ranked_claim_events
