WITH keys AS (
    SELECT feed, claim_id AS id FROM checked_claims
    UNION ALL SELECT 'members', member_id FROM checked_members
    UNION ALL SELECT 'diagnosis_ref', code FROM checked_diagnoses
    UNION ALL
    SELECT 'providers', CASE WHEN json_valid(raw_json) THEN raw_json ->> 'ProviderID' END
    FROM providers
),
copies AS (SELECT feed, id, count(*) AS n FROM keys GROUP BY ALL)
SELECT feed, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
    count(id) AS distinct_keys, count(id) FILTER (n > 1) AS repeated_keys,
    row_count - null_key_rows - distinct_keys AS surplus_rows,
    coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_rows_per_key
FROM unnest(['claims_batch', 'claims_stream', 'members', 'providers', 'diagnosis_ref']) feeds (feed)
LEFT JOIN copies USING (feed)
GROUP BY feed
