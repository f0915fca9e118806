SELECT provider_id, month_start,
    count(*) FILTER (status = 'SUBMITTED') AS submitted_count,
    count(*) FILTER (status = 'APPROVED') AS approved_count,
    count(*) FILTER (status = 'REJECTED') AS rejected_count,
    coalesce(max(claim_count) FILTER (status = 'SUBMITTED'), 0) AS submitted_claims,
    coalesce(max(claim_count) FILTER (status = 'APPROVED'), 0) AS approved_claims,
    coalesce(max(claim_count) FILTER (status = 'REJECTED'), 0) AS rejected_claims,
    sum(total_amount) AS total_amount
FROM provider_monthly_summary
GROUP BY ALL
