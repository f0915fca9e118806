WITH RECURSIVE links (here, there) AS (
    SELECT member_id_a, member_id_b FROM member_duplicate_pairs
    UNION SELECT member_id_b, member_id_a FROM member_duplicate_pairs
    UNION SELECT a.member_id, b.member_id FROM current_members a JOIN current_members b USING (email)
),
reachable (member_id, here) AS (
    SELECT member_id, member_id FROM current_members
    UNION
    SELECT member_id, there FROM reachable JOIN links USING (here)
),
ids AS (SELECT member_id, min(here) AS person_id FROM reachable GROUP BY member_id),
persons AS (
    SELECT person_id, count(DISTINCT member_id) AS id_count, count(claim_id) AS person_claims,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS person_amount
    FROM ids LEFT JOIN claims_unified USING (member_id)
    GROUP BY person_id
)
SELECT * FROM ids JOIN persons USING (person_id)
