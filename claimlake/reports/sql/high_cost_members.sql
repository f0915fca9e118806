WITH running AS (
    SELECT member_id, year(claim_date)::INT AS claim_year, claim_date, amount,
        sum(amount) OVER (PARTITION BY member_id, year(claim_date) ORDER BY claim_date) AS so_far
    FROM claims_unified SEMI JOIN current_members USING (member_id)
    WHERE status IN ('PAID', 'APPROVED') AND claim_date IS NOT NULL
)
SELECT member_id, claim_year, count(*) AS claim_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    min(claim_date) FILTER (so_far > 20000) AS crossed_on,
    (arg_min(so_far, claim_date) FILTER (so_far > 20000))::DECIMAL(28, 2) AS amount_at_crossing
FROM running
GROUP BY ALL
HAVING sum(amount) > 20000
