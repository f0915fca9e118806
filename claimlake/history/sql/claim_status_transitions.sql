SELECT a.feed, a.status AS from_status, b.status AS to_status, count(*) AS step_count,
    avg((epoch_us(b.valid_from) - epoch_us(a.valid_from)) / 3.6e9) AS mean_hours,
    max((epoch_us(b.valid_from) - epoch_us(a.valid_from)) / 3.6e9) AS max_hours,
    sum(b.amount - a.amount)::DECIMAL(28, 2) AS amount_change
FROM claim_version_history a
JOIN claim_version_history b
    ON a.feed = b.feed AND a.claim_id = b.claim_id AND a.version_no + 1 = b.version_no
GROUP BY ALL
