SELECT * EXCLUDE (errors, as_sent) FROM checked_batch_claims
