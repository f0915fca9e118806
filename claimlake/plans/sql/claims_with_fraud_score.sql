SELECT *,
    if(amount > 5000, .9, if(status = 'REJECTED' AND amount > 1000, .8, .1))::DECIMAL(1, 1)
        AS fraud_score,
    if(amount > 5000 OR status = 'REJECTED', 'HIGH_RISK', 'NORMAL') AS fraud_flag
FROM claims_enriched
