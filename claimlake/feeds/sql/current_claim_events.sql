SELECT * EXCLUDE (place, landed_at) FROM ranked_claim_events WHERE place = 1
