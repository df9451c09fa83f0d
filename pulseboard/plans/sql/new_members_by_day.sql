SELECT CAST(created_at AS DATE) AS time_group, count(*) AS new_users
FROM members WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1
