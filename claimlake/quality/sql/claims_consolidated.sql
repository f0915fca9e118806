SELECT claim_id, member_id, provider_id, claim_date, amount, status, feed, version_time
FROM (
    SELECT *, 'claims_batch' AS feed, ingest_timestamp AS version_time FROM current_batch_claims
    UNION ALL BY NAME
    SELECT *, 'claims_stream' AS feed, event_timestamp AS version_time FROM current_claim_events
)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY version_time DESC NULLS LAST, feed) = 1
