SELECT provider_id, date_trunc('month', claim_date)::DATE AS month_start, status,
    count(*) AS claim_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM current_claim_events
GROUP BY ALL
