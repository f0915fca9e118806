WITH bands AS (
    SELECT fraud_score, fraud_flag, count(*) AS claim_count, count(verdict) AS judged_count,
        count(*) FILTER (verdict) AS fraud_count,
        coalesce(sum(amount) FILTER (verdict), 0)::DECIMAL(28, 2) AS fraud_amount
    FROM claims_with_fraud_score LEFT JOIN claim_verdicts USING (claim_id)
    GROUP BY ALL
)
SELECT *, fraud_count / nullif(judged_count, 0) AS hit_rate,
    fraud_count / (SELECT nullif(sum(fraud_count), 0) FROM bands) AS fraud_share
FROM bands
