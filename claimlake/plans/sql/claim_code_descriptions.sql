SELECT claim_id,
    string_agg(code || ': ' || coalesce(description, ''), chr(10) ORDER BY feed, pos)
        AS icd10_code_descriptions
FROM (
    SELECT feed, claim_id, unnest(icd10_codes) AS code, generate_subscripts(icd10_codes, 1) AS pos
    FROM claims_unified
)
LEFT JOIN current_diagnoses USING (code)
GROUP BY claim_id
