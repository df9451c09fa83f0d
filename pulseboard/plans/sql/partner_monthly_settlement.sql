SELECT s.partner_id, CAST(date_trunc('month', p.created_at) AS DATE) AS month, count(*) AS payments,
       CAST(sum(p.amount_due) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(sum(CAST(round(p.amount_due * 0.8, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS platform_share,
       CAST(sum(p.amount_due) - sum(CAST(round(p.amount_due * 0.8, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2))
         AS partner_transfer
FROM (SELECT DISTINCT * FROM payments) p
JOIN (SELECT DISTINCT * FROM bookings) b ON b.id = p.user_scheduling_id
JOIN partner_slots s ON s.id = b.partner_schedule_id
WHERE p.status = 'PAID' AND p.created_at IS NOT NULL
GROUP BY 1, 2
