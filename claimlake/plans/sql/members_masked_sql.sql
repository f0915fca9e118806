SELECT caller AS reader_role, email, dob, count(*) AS member_count,
    count(*) FILTER (is_active) AS active_members
FROM (VALUES ('analysts'), ('admins'), (NULL), ('data-science')) callers (caller)
JOIN members_role_views ON reader_role = if(caller = 'admins', 'admins', 'analysts')
GROUP BY caller, email, dob
