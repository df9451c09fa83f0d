WITH d AS (
  SELECT s.partner_id, CAST(p.created_at AS DATE) AS day, sum(p.amount_due) AS total_revenue
  FROM (SELECT DISTINCT * FROM payments) p
  JOIN (SELECT DISTINCT * FROM bookings) b ON b.id = p.user_scheduling_id
  JOIN partner_slots s ON s.id = b.partner_schedule_id
  WHERE p.status = 'PAID' AND p.created_at IS NOT NULL
  GROUP BY 1, 2),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY day DESC) AS rn FROM d)
      WHERE rn <= 30)
SELECT partner_id, list(strftime(day, '%Y-%m-%d') ORDER BY day DESC) AS labels,
       list(CAST(total_revenue AS DOUBLE) ORDER BY day DESC) AS "values"
FROM k GROUP BY partner_id
