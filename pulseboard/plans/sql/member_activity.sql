SELECT user_id, CAST(created_at AS DATE) AS day, count(*) AS checkins
FROM (SELECT DISTINCT * FROM visits) v
WHERE type = 'CHECKIN' AND created_at >= TIMESTAMP '2025-12-01 00:00:00' AND user_id IS NOT NULL
GROUP BY 1, 2
