WITH versions AS (
    SELECT *, {'plan': plan_type, 'region': region, 'active': is_active} AS cover
    FROM checked_members m
    WHERE len(errors) = 0 AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id, last_updated ORDER BY landed_at DESC, m) = 1
),
starts AS (
    SELECT * FROM versions
    QUALIFY cover IS DISTINCT FROM lag(cover) OVER (PARTITION BY member_id ORDER BY last_updated)
)
SELECT member_id, last_updated AS valid_from,
    lead(last_updated) OVER (PARTITION BY member_id ORDER BY last_updated) AS valid_to,
    plan_type, region, is_active
FROM starts
