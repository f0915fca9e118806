WITH services AS (
    SELECT *, list_sort(list_distinct(
        [trim(code, ' ') FOR code IN cpt_codes IF trim(code, ' ') != '']
    )) AS procedures
    FROM current_batch_claims
    WHERE service_date IS NOT NULL
)
SELECT claim_id, first(claim_id) OVER bills AS original_claim_id, member_id, provider_id,
    service_date, amount, (claim_date - first(claim_date) OVER bills)::INT AS days_after
FROM services
WHERE len(procedures) > 0
WINDOW bills AS (
    PARTITION BY member_id, provider_id, service_date, procedures
    ORDER BY claim_date NULLS LAST, claim_id
)
QUALIFY claim_id != original_claim_id
