SELECT date_trunc('month', claim_date)::DATE AS month_start, count(*) AS claim_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM claims_unified
GROUP BY ALL
