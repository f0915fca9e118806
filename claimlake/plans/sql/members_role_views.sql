SELECT 'admins' AS reader_role, * FROM current_members
UNION ALL
SELECT 'analysts', * REPLACE (
    make_date(year(dob), 1, 1) AS dob,
    email[1] || '*****' || if(contains(email, '@'), email[instr(email, '@'):], '') AS email
)
FROM current_members
