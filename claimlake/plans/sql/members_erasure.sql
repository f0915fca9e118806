SELECT m.member_id,
    count(*) AS bronze_rows,
    (SELECT count(*) FROM members_quarantine q WHERE q.member_id = m.member_id) AS quarantined_rows,
    (SELECT count(*) FROM members_refresh s WHERE s.member_id = m.member_id) AS silver_rows,
    (SELECT count(*) FROM claims_unified c WHERE c.member_id = m.member_id) AS unlinked_claims
FROM members_conformed m
WHERE m.member_id IS NOT NULL
GROUP BY m.member_id
HAVING max(m.landed_at) < (SELECT max(landed_at) FROM members_conformed)
