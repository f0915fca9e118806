WITH claims AS (
    SELECT feed, claim_id, provider_id, trim(cpt_codes[1], ' ') AS procedure_code, amount
    FROM claims_unified
    WHERE procedure_code != ''
),
norms AS (
    SELECT procedure_code, count(*) AS peer_count,
        list(amount ORDER BY amount)[ceil(count(*) / 4)::BIGINT] AS lower_quartile,
        list(amount ORDER BY amount)[ceil(count(*) * 3 / 4)::BIGINT] AS upper_quartile
    FROM claims
    GROUP BY procedure_code
)
SELECT *
FROM claims JOIN norms USING (procedure_code)
WHERE peer_count >= 20
    AND amount > upper_quartile + 3 * (upper_quartile - lower_quartile)::DECIMAL(28, 2)
