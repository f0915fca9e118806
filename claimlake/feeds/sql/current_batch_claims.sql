SELECT * EXCLUDE (place, landed_at) FROM ranked_batch_claims WHERE place = 1
