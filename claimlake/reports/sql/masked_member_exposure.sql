SELECT region, count(*) AS member_count,
    count(DISTINCT (year(dob), gender, plan_type)) AS group_count, min(alike) AS smallest_group,
    count(*) FILTER (alike = 1) AS unique_members, count(*) FILTER (alike < 5) AS exposed_members
FROM (
    SELECT *, count(*) OVER (PARTITION BY year(dob), gender, region, plan_type) AS alike
    FROM current_members
)
GROUP BY region
