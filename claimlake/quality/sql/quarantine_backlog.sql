SELECT feed, claim_id, if(silver.place IS NULL, 'NEVER_LOADED', 'STALE') AS problem,
    count(*) AS rejected_rows, min(landed_at) AS first_landed_at,
    list_sort(list_distinct(flatten(list(bad.errors)))) AS errors
FROM checked_claims bad
LEFT JOIN (FROM ranked_claims WHERE place = 1) silver USING (feed, claim_id)
WHERE len(bad.errors) > 0 AND claim_id IS NOT NULL
GROUP BY feed, claim_id, silver.place
HAVING silver.place IS NULL OR bool_or(bad.sent_at > coalesce(silver.sent_at, '-infinity'))
