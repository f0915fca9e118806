SELECT provider_id, count(*) AS claim_count FROM claims_enriched GROUP BY ALL
