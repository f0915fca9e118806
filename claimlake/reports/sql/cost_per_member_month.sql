WITH last_listed AS (
    SELECT member_id, max(landed_at) AS listed_at FROM checked_members GROUP BY ALL
),
periods AS (
    SELECT h.*, effective_date,
        (SELECT min(landed_at) FROM checked_members WHERE landed_at > listed_at) AS left_at
    FROM member_plan_history h JOIN current_members USING (member_id) JOIN last_listed USING (member_id)
    WHERE h.is_active
),
covered_days AS (
    SELECT member_id, plan_type, day, date_trunc('month', day)::DATE AS month_start
    FROM (SELECT *, unnest(range(valid_from::DATE, DATE '2025-02-01', INTERVAL 1 DAY)) AS day FROM periods)
    WHERE day >= greatest(valid_from, effective_date) AND day < least(valid_to, left_at, TIMESTAMP 'infinity')
),
billed_days AS (
    SELECT member_id, claim_date AS day, count(*) AS claims, sum(amount) AS amount
    FROM claims_unified WHERE status IN ('PAID', 'APPROVED') GROUP BY ALL
)
SELECT plan_type, month_start, sum(claims)::BIGINT AS claim_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(*) / day(last_day(month_start)) AS member_months, total_amount / member_months AS cost_per_member
FROM covered_days LEFT JOIN billed_days USING (member_id, day)
GROUP BY plan_type, month_start
HAVING claim_count > 0
