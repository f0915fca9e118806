SELECT feed, landed_at, count(*) AS row_count,
    avg(count(*)) OVER (
        PARTITION BY feed, dayofweek(landed_at) ORDER BY landed_at
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ) AS usual_rows,
    CASE
        WHEN row_count > usual_rows * 2 THEN 'SURPLUS'
        WHEN row_count < usual_rows / 2 THEN 'SHORT'
    END AS finding
FROM checked_claims
GROUP BY feed, landed_at
