-- The valid events. Among any deliveries, the event of a claim with the least `place` wins.
SELECT * EXCLUDE (errors, raw_json), row_number() OVER (
    PARTITION BY claim_id
    ORDER BY event_timestamp DESC NULLS LAST,
        CASE WHEN event_timestamp IS NULL THEN landed_at END DESC, landed_at, raw_json, source_file
) AS place
FROM checked_claim_events
WHERE len(errors) = 0
