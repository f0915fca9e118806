-- The mean is rounded half up in whole millionths, since dividing decimals would give a double.
SELECT provider_id, date_trunc('month', claim_date)::DATE AS month_start, status,
    count(*) AS claim_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    (((sum(amount) * 2000000)::HUGEINT + count(*)) // (2 * count(*)) * 0.000001)::DECIMAL(22, 6)
        AS avg_amount
FROM claims_enriched
GROUP BY ALL
