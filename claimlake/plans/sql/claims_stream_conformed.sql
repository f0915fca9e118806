SELECT * EXCLUDE (errors, raw_json) FROM checked_claim_events
