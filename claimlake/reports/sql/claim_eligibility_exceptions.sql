SELECT feed, claim_id, member_id, provider_id, coalesce(service_date, claim_date) AS care_date,
    amount, status,
    [reason FOR reason IN [
        CASE WHEN coalesce(service_date, claim_date) < effective_date THEN 'BEFORE_COVER' END,
        CASE WHEN NOT m.is_active THEN 'MEMBER_INACTIVE' END,
        CASE WHEN NOT p.is_active THEN 'PROVIDER_INACTIVE' END
    ] IF reason IS NOT NULL] AS reasons
FROM claims_unified
LEFT JOIN current_members m USING (member_id)
LEFT JOIN current_providers p USING (provider_id)
WHERE len(reasons) > 0
