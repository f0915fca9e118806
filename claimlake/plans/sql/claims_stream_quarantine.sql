SELECT * FROM checked_claim_events WHERE len(errors) > 0
