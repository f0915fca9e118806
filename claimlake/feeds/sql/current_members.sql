SELECT * EXCLUDE (errors, landed_at)
FROM checked_members m
WHERE len(errors) = 0
QUALIFY row_number() OVER (
    PARTITION BY member_id ORDER BY last_updated DESC NULLS LAST, landed_at DESC, m
) = 1
