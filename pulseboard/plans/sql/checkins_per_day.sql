SELECT CAST(created_at AS DATE) AS day, count(*) AS total_checkins
FROM (SELECT DISTINCT * FROM visits) v
WHERE type = 'CHECKIN' AND created_at IS NOT NULL GROUP BY 1
