SELECT quarter_start,
    ['region_plan', 'region', 'plan', 'all'][grouping(member_region, plan_type) + 1] AS breakdown,
    member_region, plan_type, count(*) AS claim_count,
    count(*) FILTER (status = 'REJECTED') AS rejected_count,
    count(DISTINCT member_id) AS member_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    coalesce(sum(amount) FILTER (status = 'PAID'), 0)::DECIMAL(28, 2) AS paid_amount
FROM (SELECT *, date_trunc('quarter', claim_date)::DATE AS quarter_start FROM claims_enriched)
GROUP BY quarter_start, CUBE (member_region, plan_type)
