WITH cells AS (
    SELECT date_trunc('month', service_date)::DATE AS service_month,
        date_diff('month', service_date, claim_date)::INT AS lag_months,
        count(*) AS claim_count, sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM current_batch_claims
    WHERE service_date IS NOT NULL AND claim_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (sum(total_amount) OVER (PARTITION BY service_month ORDER BY lag_months))::DECIMAL(28, 2)
        AS cumulative_amount,
    cumulative_amount / nullif(sum(total_amount) OVER (PARTITION BY service_month), 0) AS filed_share
FROM cells
