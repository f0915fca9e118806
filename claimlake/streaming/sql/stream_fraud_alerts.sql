SELECT DISTINCT claim_id, event_timestamp, member_id, provider_id, amount, status,
    if(amount > 5000, .9, if(amount > 1000, .8, .1))::DECIMAL(1, 1) AS fraud_score,
    plan_type, specialty
FROM ranked_claim_events
LEFT JOIN current_members USING (member_id)
LEFT JOIN current_providers USING (provider_id)
WHERE amount > 5000 OR status = 'REJECTED'
