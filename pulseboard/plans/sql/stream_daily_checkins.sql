SELECT partner_id, CAST(created_at AS DATE) AS day, count(DISTINCT id) AS total_checkins
FROM visits WHERE type = 'CHECKIN' AND partner_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2
