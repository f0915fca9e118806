SELECT as_of, claim_id, member_id, provider_id, claim_date, amount, status, ingest_timestamp,
    source_file
FROM ranked_batch_claims
JOIN unnest(['2024-04-01', '2024-07-01', '2024-10-01']::TIMESTAMP[]) moments (as_of)
    ON landed_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, claim_id ORDER BY place) = 1
