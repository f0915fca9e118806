WITH billed AS (
    SELECT provider_id, date_trunc('month', claim_date)::DATE AS month_start,
        count(*) AS claim_count, sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM claims_enriched
    GROUP BY ALL
)
SELECT b.*, sum(earlier.total_amount)::DECIMAL(28, 2) AS prior_amount,
    b.total_amount / (sum(earlier.total_amount) / 3) AS spike_ratio
FROM billed b
JOIN billed earlier ON b.provider_id = earlier.provider_id
    AND date_diff('month', earlier.month_start, b.month_start) BETWEEN 1 AND 3
GROUP BY b.provider_id, b.month_start, b.claim_count, b.total_amount
HAVING prior_amount > 0 AND b.total_amount > prior_amount
