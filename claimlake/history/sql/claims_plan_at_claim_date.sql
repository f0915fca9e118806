SELECT feed, claim_id, c.member_id, claim_date, amount,
    h.plan_type AS plan_then, h.is_active AS active_then, m.plan_type AS plan_now,
    coalesce(h.plan_type != m.plan_type, false) AS plan_changed
FROM claims_unified c
LEFT JOIN member_plan_history h ON c.member_id = h.member_id
    AND claim_date >= valid_from AND claim_date < coalesce(valid_to, 'infinity')
LEFT JOIN current_members m ON c.member_id = m.member_id
