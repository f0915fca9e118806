WITH versions AS (
    SELECT * FROM ranked_claims
    WHERE sent_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, claim_id, sent_at ORDER BY place) = 1
)
SELECT feed, claim_id, sent_at AS valid_from, lead(sent_at) OVER in_time AS valid_to,
    (row_number() OVER in_time)::INT AS version_no, provider_id, amount, status
FROM versions
WINDOW in_time AS (PARTITION BY feed, claim_id ORDER BY sent_at)
