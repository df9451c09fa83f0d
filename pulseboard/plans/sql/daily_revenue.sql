SELECT CAST(created_at AS DATE) AS day, CAST(sum(amount_due) AS DECIMAL(20,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM payments) p
WHERE status = 'PAID' AND created_at IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
