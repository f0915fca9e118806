SELECT 'claims_batch' AS feed, claim_id, member_id, provider_id, claim_date, service_date, amount,
    status, icd10_codes, cpt_codes
FROM current_batch_claims
UNION ALL BY NAME
SELECT 'claims_stream' AS feed, * EXCLUDE (event_timestamp, source_file) FROM current_claim_events
