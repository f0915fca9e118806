WITH ids AS (
    SELECT reference_kind, missing_value AS id, count(*) AS claim_count
    FROM orphan_references WHERE reference_kind != 'diagnosis' GROUP BY ALL
    UNION ALL SELECT 'member', member_id, NULL FROM current_members
    UNION ALL SELECT 'provider', provider_id, NULL FROM current_providers
),
plain_ids AS (
    SELECT *, regexp_replace(
        upper(regexp_replace(id, '[^A-Za-z0-9]', '', 'g')), '(^|[A-Z])0+', '\1', 'g'
    ) AS plain
    FROM ids
)
SELECT orphan.reference_kind, orphan.id AS missing_value, orphan.claim_count,
    count(known.id) AS candidate_count,
    CASE WHEN count(known.id) = 1 THEN min(known.id) END AS matched_id
FROM (FROM plain_ids WHERE claim_count IS NOT NULL) orphan
LEFT JOIN (FROM plain_ids WHERE claim_count IS NULL AND plain != '') known
    USING (reference_kind, plain)
GROUP BY ALL
