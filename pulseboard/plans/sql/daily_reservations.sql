SELECT CAST(created_at AS DATE) AS day, count(*) AS total_reservations
FROM (SELECT DISTINCT * FROM bookings) b
WHERE created_at IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
