WITH events AS (
    SELECT DISTINCT member_id, claim_id, event_timestamp
    FROM ranked_claim_events
    WHERE event_timestamp IS NOT NULL
),
pauses AS (
    SELECT *, event_timestamp > INTERVAL 72 HOUR + lag(event_timestamp) OVER (
        PARTITION BY member_id ORDER BY event_timestamp
    ) AS follows_pause
    FROM events
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (
        PARTITION BY member_id ORDER BY event_timestamp
    ) AS episode
    FROM pauses
)
SELECT member_id, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
    count(*) AS event_count, count(DISTINCT claim_id) AS claim_count
FROM numbered
GROUP BY member_id, episode
