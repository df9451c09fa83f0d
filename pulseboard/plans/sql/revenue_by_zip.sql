SELECT m.zip_code, CAST(sum(p.amount_due) AS DECIMAL(20,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM payments) p
JOIN (SELECT DISTINCT * FROM bookings) b ON b.id = p.user_scheduling_id
JOIN members m ON m.id = b.user_id
WHERE p.status = 'PAID' AND m.zip_code IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10
