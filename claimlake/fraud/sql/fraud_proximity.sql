WITH RECURSIVE links AS (
    SELECT unnest([provider_id_a, provider_id_b]) AS provider_id,
        unnest([provider_id_b, provider_id_a]) AS neighbour
    FROM provider_shared_members
    WHERE overlap >= 0.1
),
walks (provider_id, hops, origin) AS (
    SELECT provider_id, 0, provider_id
    FROM claims_enriched JOIN claim_verdicts USING (claim_id)
    WHERE provider_id IS NOT NULL
    GROUP BY provider_id
    HAVING count(DISTINCT claim_id) FILTER (verdict) >= greatest(2, count(DISTINCT claim_id) / 2)
    UNION
    SELECT neighbour, hops + 1, origin FROM walks JOIN links USING (provider_id) WHERE hops < 4
)
SELECT provider_id, min(hops) AS hops, first(origin ORDER BY hops, origin) AS nearest_source
FROM walks
GROUP BY provider_id
