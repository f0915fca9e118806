WITH RECURSIVE billed AS (
    SELECT * FROM (
        SELECT DISTINCT feed, claim_id, trim(unnest(cpt_codes), ' ') AS code FROM claims_unified
    )
    WHERE code != ''
),
total AS (SELECT count(*) AS claims FROM claims_unified),
contained (feed, claim_id, codes) AS (
    SELECT feed, claim_id, [code] FROM billed
    UNION ALL
    SELECT feed, claim_id, list_append(codes, code)
    FROM contained JOIN billed USING (feed, claim_id)
    WHERE code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, code) * 1000 >= greatest(3000, (FROM total))
)
SELECT array_to_string(codes, ';') AS bundle, len(codes)::INT AS bundle_size,
    count(*) AS claim_count, count(*) / (FROM total) AS support
FROM contained
WHERE len(codes) > 1
GROUP BY codes
