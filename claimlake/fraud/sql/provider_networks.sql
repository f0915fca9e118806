WITH RECURSIVE details AS (
    SELECT DISTINCT provider_id, tin, [lower(trim(part, ' ')) FOR part IN [address, city, state]] AS place
    FROM checked_providers
    WHERE len(errors) = 0
),
links (here, there) AS (
    SELECT a.provider_id, b.provider_id FROM details a JOIN details b USING (tin)
    UNION
    SELECT a.provider_id, b.provider_id FROM details a JOIN details b USING (place)
),
reachable (provider_id, here) AS (
    SELECT provider_id, provider_id FROM current_providers
    UNION
    SELECT provider_id, there FROM reachable JOIN links USING (here)
)
SELECT provider_id, min(here) AS network_id, count(*) AS network_size
FROM reachable
GROUP BY provider_id
