WITH d AS (
  SELECT s.partner_id, CAST(p.created_at AS DATE) AS day, CAST(sum(p.amount_due) AS DECIMAL(20,2)) AS total_revenue
  FROM (SELECT DISTINCT * FROM payments) p
  JOIN (SELECT DISTINCT * FROM bookings) b ON b.id = p.user_scheduling_id
  JOIN partner_slots s ON s.id = b.partner_schedule_id
  WHERE p.status = 'PAID' AND p.created_at IS NOT NULL
  GROUP BY 1, 2)
SELECT partner_id, day, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY day DESC) AS rn FROM d)
WHERE rn <= 30
