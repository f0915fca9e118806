SELECT * EXCLUDE (as_sent) FROM checked_batch_claims WHERE len(errors) > 0
