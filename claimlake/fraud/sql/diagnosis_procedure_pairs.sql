WITH diagnoses AS (
    SELECT *, count(*) OVER (PARTITION BY diagnosis_code) AS diagnosis_claims
    FROM (
        SELECT DISTINCT feed, claim_id, upper(trim(unnest(icd10_codes), ' ')) AS diagnosis_code
        FROM claims_unified
    )
),
procedures AS (
    SELECT *, count(*) OVER (PARTITION BY procedure_code) AS procedure_claims
    FROM (
        SELECT DISTINCT feed, claim_id, upper(trim(unnest(cpt_codes), ' ')) AS procedure_code
        FROM claims_unified
    )
)
SELECT diagnosis_code, procedure_code, count(*) AS pair_claims, diagnosis_claims, procedure_claims,
    count(*) * (SELECT count(*) FROM claims_unified) / (diagnosis_claims * procedure_claims) AS lift
FROM diagnoses JOIN procedures USING (feed, claim_id)
WHERE diagnosis_code != '' AND procedure_code != ''
GROUP BY diagnosis_code, procedure_code, diagnosis_claims, procedure_claims
