WITH largest AS (
    SELECT landed_at FROM claims_batch GROUP BY landed_at ORDER BY count(*) DESC, landed_at LIMIT 1
),
successors AS (
    SELECT * FROM ranked_batch_claims ANTI JOIN largest USING (landed_at)
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY place) = 1
)
SELECT claim_id, if(s.place IS NULL, 'REMOVED', 'RESTORED') AS outcome,
    was.amount AS withdrawn_amount, s.amount, s.status, s.ingest_timestamp, s.source_file
FROM ranked_batch_claims was
JOIN largest USING (landed_at)
LEFT JOIN successors s USING (claim_id)
WHERE was.place = 1
