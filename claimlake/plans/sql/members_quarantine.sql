SELECT * REPLACE (
    make_date(year(dob), 1, 1) AS dob,
    email[1] || '*****' || if(contains(email, '@'), email[instr(email, '@'):], '') AS email
)
FROM checked_members
WHERE len(errors) > 0
