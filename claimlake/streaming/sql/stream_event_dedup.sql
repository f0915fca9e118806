SELECT DISTINCT * EXCLUDE (source_file, landed_at, place) FROM ranked_claim_events
