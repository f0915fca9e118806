SELECT 'admins' AS reader_role, member_id, landed_at, email, dob FROM members_conformed
UNION ALL
SELECT 'analysts', member_id, landed_at,
    left(email, 1) || '*****' || if(contains(email, '@'), email[instr(email, '@'):], ''),
    make_date(year(dob), 1, 1)
FROM members_conformed
