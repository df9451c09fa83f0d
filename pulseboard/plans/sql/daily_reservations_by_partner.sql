WITH d AS (
  SELECT s.partner_id, CAST(b.created_at AS DATE) AS day, count(*) AS total_reservations
  FROM (SELECT DISTINCT * FROM bookings) b
  JOIN partner_slots s ON s.id = b.partner_schedule_id
  WHERE b.created_at IS NOT NULL
  GROUP BY 1, 2)
SELECT partner_id, day, total_reservations FROM (
  SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY day DESC) AS rn FROM d)
WHERE rn <= 30
