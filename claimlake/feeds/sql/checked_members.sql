-- Every member row, normalised, with the rules that it breaks on 1 January 2025.
WITH typed AS (
    SELECT trim(member_id, ' ') AS member_id, trim(name, ' ') AS name, dob::DATE AS dob,
        upper(trim(gender, ' ')) AS gender, trim(region, ' ') AS region,
        trim(plan_type, ' ') AS plan_type, effective_date::DATE AS effective_date,
        lower(trim(email, ' ')) AS email, is_active, last_updated, landed_at
    FROM members
)
SELECT *, [error FOR error IN [
    CASE WHEN member_id IS NULL THEN 'MISSING_MEMBERID' END,
    CASE WHEN dob IS NULL OR dob NOT BETWEEN '1905-01-01' AND '2025-01-01' THEN 'INVALID_DOB' END,
    CASE WHEN NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
        THEN 'INVALID_EMAIL' END,
    CASE WHEN effective_date IS NULL OR effective_date > '2025-01-01'
        THEN 'INVALID_EFFECTIVE_DATE' END,
    CASE WHEN gender IS NULL OR gender NOT IN ('M', 'F', 'O', 'U') THEN 'INVALID_GENDER' END
] IF error IS NOT NULL] AS errors
FROM typed
