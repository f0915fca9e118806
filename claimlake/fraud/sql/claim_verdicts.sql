SELECT claim_id, first(is_fraud ORDER BY reviewed_at DESC, is_fraud DESC) AS verdict
FROM fraud_reviews
WHERE is_fraud IS NOT NULL
GROUP BY claim_id
