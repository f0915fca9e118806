WITH patients AS (
    SELECT provider_id, member_id, count(*) OVER (PARTITION BY provider_id) AS size
    FROM claims_enriched
    WHERE provider_id IS NOT NULL AND member_id IS NOT NULL
    GROUP BY provider_id, member_id
)
SELECT a.provider_id AS provider_id_a, b.provider_id AS provider_id_b, count(*) AS shared_members,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM patients a JOIN patients b ON a.member_id = b.member_id AND a.provider_id < b.provider_id
GROUP BY a.provider_id, b.provider_id, a.size, b.size
HAVING count(*) >= 3
