SELECT CAST(created_at AS DATE) AS day, count(DISTINCT user_id) AS dau
FROM visits WHERE created_at IS NOT NULL GROUP BY 1
