SELECT feed, claim_id, 'member' AS reference_kind, member_id AS missing_value
FROM claims_unified ANTI JOIN current_members USING (member_id)
UNION
SELECT feed, claim_id, 'provider', provider_id
FROM claims_unified ANTI JOIN current_providers USING (provider_id)
UNION
SELECT feed, claim_id, 'diagnosis', code
FROM (SELECT feed, claim_id, unnest(icd10_codes) AS code FROM claims_unified)
ANTI JOIN current_diagnoses USING (code)
