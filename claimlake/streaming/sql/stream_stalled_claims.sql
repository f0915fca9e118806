SELECT claim_id, provider_id, status, amount, event_timestamp,
    ((epoch_us(clock) - epoch_us(event_timestamp)) // 86400000000)::INT AS idle_days
FROM (SELECT *, (SELECT max(landed_at) FROM claims_stream) AS clock FROM current_claim_events)
WHERE status IN ('SUBMITTED', 'PENDING') AND event_timestamp < clock - INTERVAL 720 HOUR
