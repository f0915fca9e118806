WITH events AS (
    SELECT DISTINCT provider_id, claim_id, event_timestamp, amount
    FROM ranked_claim_events
    WHERE event_timestamp IS NOT NULL
)
SELECT provider_id, window_start, window_start + INTERVAL 7 DAY AS window_end,
    count(*) AS event_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (
    SELECT *, (event_timestamp::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start FROM events
)
GROUP BY provider_id, window_start
HAVING count(*) >= 5
