SELECT CAST(created_at AS DATE) AS day, count(DISTINCT user_id) AS dau
FROM visits
WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00'
GROUP BY 1 ORDER BY 1 DESC
