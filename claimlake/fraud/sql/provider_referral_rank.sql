WITH RECURSIVE visits AS (
    SELECT provider_id, lead(provider_id) OVER in_time AS target,
        lead(claim_date) OVER in_time - claim_date AS days_between
    FROM claims_enriched
    WHERE member_id IS NOT NULL AND provider_id IS NOT NULL AND claim_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY member_id ORDER BY claim_date, claim_id, provider_id)
),
links AS (
    SELECT provider_id, target, count(*) AS weight,
        count(*) / sum(count(*)) OVER (PARTITION BY provider_id) AS portion
    FROM visits
    WHERE provider_id != target AND days_between <= 30
    GROUP BY provider_id, target
),
nodes AS (SELECT provider_id, count(*) OVER () AS n FROM visits GROUP BY provider_id),
ranks (iteration, provider_id, n, mass) AS (
    SELECT 0, provider_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, provider_id, n, 0.15 / n + 0.85 * (
        coalesce(inflow, 0)
        + (SELECT coalesce(sum(mass), 0) FROM ranks ANTI JOIN links USING (provider_id)) / n
    )
    FROM ranks
    LEFT JOIN (
        SELECT target, sum(mass * portion) AS inflow
        FROM ranks JOIN links USING (provider_id)
        GROUP BY target
    ) ON target = provider_id
    WHERE iteration < 20
)
SELECT provider_id,
    (SELECT coalesce(sum(weight), 0)::BIGINT FROM links WHERE target = ranks.provider_id)
        AS incoming_weight,
    mass AS flow_rank
FROM ranks
WHERE iteration = 20
