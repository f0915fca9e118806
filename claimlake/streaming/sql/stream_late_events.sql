SELECT e.*, max(earlier.event_timestamp) AS newest_known
FROM (
    SELECT claim_id, event_timestamp, landed_at, count(*) AS copies
    FROM ranked_claim_events
    GROUP BY ALL
) e
JOIN ranked_claim_events earlier ON e.claim_id = earlier.claim_id
    AND earlier.landed_at < e.landed_at AND earlier.event_timestamp > e.event_timestamp
GROUP BY ALL
