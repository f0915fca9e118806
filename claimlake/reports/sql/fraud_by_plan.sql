SELECT plan_type, fraud_flag, count(*) AS claim_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM claims_with_fraud_score
GROUP BY ALL
