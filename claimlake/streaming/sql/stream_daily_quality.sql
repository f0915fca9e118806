SELECT event_timestamp::DATE AS event_day, count(*) AS line_count,
    count(*) FILTER (len(errors) > 0) AS rejected_count,
    coalesce(sum(amount) FILTER (len(errors) = 0), 0)::DECIMAL(28, 2) AS valid_amount
FROM checked_claim_events
GROUP BY ALL
