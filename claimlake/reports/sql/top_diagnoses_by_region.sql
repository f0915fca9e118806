WITH costs AS (
    SELECT region AS member_region, upper(trim(icd10_codes[1], ' ')) AS code,
        count(*) AS claim_count, sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM claims_unified LEFT JOIN current_members USING (member_id)
    WHERE code != ''
    GROUP BY ALL
)
SELECT member_region,
    (row_number() OVER (PARTITION BY member_region ORDER BY total_amount DESC, code))::INT
        AS cost_rank,
    code, description, claim_count, total_amount
FROM costs LEFT JOIN current_diagnoses USING (code)
QUALIFY cost_rank <= 10
