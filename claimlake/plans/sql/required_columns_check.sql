WITH offered AS (
    SELECT 'members' AS feed, 'unchecked' AS stage, count(*) AS size,
        ['member_id'] AS required, [count(member_id)] AS filled
    FROM checked_members
    UNION ALL
    SELECT 'members', 'checked', count(*), ['member_id'], [count(member_id)] FROM current_members
    UNION ALL
    SELECT 'providers', 'unchecked', count(*), ['provider_id'], [count(provider_id)]
    FROM checked_providers
    UNION ALL
    SELECT 'providers', 'checked', count(*), ['provider_id'], [count(provider_id)]
    FROM current_providers
    UNION ALL
    SELECT 'claims_stream', 'unchecked', count(*), ['claim_id', 'member_id', 'provider_id'],
        [count(claim_id), count(member_id), count(provider_id)]
    FROM checked_claim_events
    UNION ALL
    SELECT 'claims_stream', 'checked', count(*), ['claim_id', 'member_id', 'provider_id'],
        [count(claim_id), count(member_id), count(provider_id)]
    FROM current_claim_events
)
SELECT feed, stage, unnest(required) AS column_name, size - unnest(filled) AS null_rows,
    list_min(filled) = size AS accepted, if(list_min(filled) = size, size, 0) AS stored_rows
FROM offered
