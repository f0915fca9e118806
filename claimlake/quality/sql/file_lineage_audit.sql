WITH delivered AS (
    SELECT feed, source_file, min(landed_at) AS first_landed_at, count(*) AS raw_rows,
        count(*) FILTER (len(errors) > 0) AS quarantined_rows
    FROM checked_claims
    GROUP BY ALL
)
SELECT delivered.*, count(*) FILTER (place > 1) AS superseded_rows,
    count(*) FILTER (place = 1) AS current_rows,
    coalesce(sum(amount) FILTER (place = 1), 0)::DECIMAL(28, 2) AS current_amount
FROM delivered LEFT JOIN ranked_claims USING (feed, source_file)
GROUP BY ALL
