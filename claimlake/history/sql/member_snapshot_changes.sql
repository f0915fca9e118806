WITH snapshots AS (
    SELECT landed_at, row_number() OVER (ORDER BY landed_at) AS n FROM members GROUP BY landed_at
),
states AS (
    SELECT m.* EXCLUDE (landed_at), n
    FROM checked_members m JOIN snapshots USING (landed_at)
    WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id, n ORDER BY last_updated DESC NULLS LAST, m) = 1
),
compared AS (
    SELECT n, member_id,
        CASE WHEN a.errors IS NULL THEN 'INSERT' WHEN b.errors IS NULL THEN 'DELETE' ELSE 'UPDATE' END
            AS change_type,
        [changed FOR changed IN [
            CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
            CASE WHEN a.dob IS DISTINCT FROM b.dob THEN 'dob' END,
            CASE WHEN a.gender IS DISTINCT FROM b.gender THEN 'gender' END,
            CASE WHEN a.region IS DISTINCT FROM b.region THEN 'region' END,
            CASE WHEN a.plan_type IS DISTINCT FROM b.plan_type THEN 'plan_type' END,
            CASE WHEN a.effective_date IS DISTINCT FROM b.effective_date THEN 'effective_date' END,
            CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
            CASE WHEN a.is_active IS DISTINCT FROM b.is_active THEN 'is_active' END
        ] IF changed IS NOT NULL] AS differing
    FROM (SELECT * REPLACE (n + 1 AS n) FROM states) a FULL JOIN states b USING (n, member_id)
)
SELECT landed_at, member_id, change_type, if(change_type = 'UPDATE', differing, []) AS changed_columns
FROM compared JOIN snapshots USING (n)
WHERE change_type != 'UPDATE' OR len(differing) > 0
