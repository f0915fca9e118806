SELECT feed, date_trunc('month', landed_at)::DATE AS month_start, count(*) AS row_count,
    count(*) - count(delay) AS undated_rows, count(*) FILTER (delay > 24) AS overdue_rows,
    avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM (SELECT *, (epoch_us(landed_at) - epoch_us(sent_at)) / 3.6e9 AS delay FROM checked_claims)
GROUP BY ALL
