WITH billed AS (
    SELECT specialty, provider_id, count(*) AS claim_count,
        count(*) FILTER (fraud_flag = 'HIGH_RISK') AS high_risk_count,
        (sum(amount) FILTER (fraud_flag = 'HIGH_RISK'))::DECIMAL(28, 2) AS high_risk_amount
    FROM claims_with_fraud_score
    WHERE provider_id IS NOT NULL
    GROUP BY ALL
)
SELECT specialty,
    (row_number() OVER (peers ORDER BY high_risk_amount DESC NULLS LAST, provider_id))::INT
        AS risk_rank,
    provider_id, claim_count, high_risk_count, high_risk_amount,
    high_risk_count / claim_count AS high_risk_share,
    sum(high_risk_count) OVER peers / sum(claim_count) OVER peers AS specialty_share
FROM billed
WINDOW peers AS (PARTITION BY specialty)
QUALIFY risk_rank <= 10 AND high_risk_count > 0
