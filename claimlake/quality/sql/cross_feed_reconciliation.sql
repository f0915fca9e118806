SELECT claim_id,
    [name FOR name IN [
        CASE WHEN b.member_id IS DISTINCT FROM e.member_id THEN 'member_id' END,
        CASE WHEN b.provider_id IS DISTINCT FROM e.provider_id THEN 'provider_id' END,
        CASE WHEN b.claim_date IS DISTINCT FROM e.claim_date THEN 'claim_date' END,
        CASE WHEN b.amount IS DISTINCT FROM e.amount THEN 'amount' END,
        CASE WHEN b.status IS DISTINCT FROM e.status THEN 'status' END,
        CASE WHEN b.icd10_codes IS DISTINCT FROM e.icd10_codes THEN 'icd10_codes' END,
        CASE WHEN b.cpt_codes IS DISTINCT FROM e.cpt_codes THEN 'cpt_codes' END
    ] IF name IS NOT NULL] AS differing_columns,
    b.amount AS batch_amount, e.amount AS stream_amount,
    CASE
        WHEN ingest_timestamp > event_timestamp THEN 'claims_batch'
        WHEN ingest_timestamp < event_timestamp THEN 'claims_stream'
    END AS newer_feed
FROM current_batch_claims b JOIN current_claim_events e USING (claim_id)
