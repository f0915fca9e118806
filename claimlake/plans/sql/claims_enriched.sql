SELECT claim_id, claim_date, amount, status,
    m.member_id, m.name AS member_name, m.region AS member_region, m.plan_type,
    p.provider_id, p.name AS provider_name, p.specialty, icd10_code_descriptions
FROM claims_unified
JOIN claim_code_descriptions USING (claim_id)
LEFT JOIN current_members m USING (member_id)
LEFT JOIN current_providers p USING (provider_id)
