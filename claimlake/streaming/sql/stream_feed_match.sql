SELECT DISTINCT claim_id, ingest_timestamp, event_timestamp,
    b.amount AS batch_amount, e.amount AS stream_amount
FROM ranked_batch_claims b JOIN ranked_claim_events e USING (claim_id)
WHERE event_timestamp
    BETWEEN ingest_timestamp - INTERVAL 168 HOUR AND ingest_timestamp + INTERVAL 168 HOUR
