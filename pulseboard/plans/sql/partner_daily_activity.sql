WITH c AS (
  SELECT partner_id, CAST(created_at AS DATE) AS day, count(*) AS n
  FROM (SELECT DISTINCT * FROM visits) v
  WHERE type = 'CHECKIN' AND partner_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT s.partner_id, CAST(b.created_at AS DATE) AS day, count(*) AS n
  FROM (SELECT DISTINCT * FROM bookings) b JOIN partner_slots s ON s.id = b.partner_schedule_id
  WHERE b.created_at IS NOT NULL GROUP BY 1, 2),
v AS (
  SELECT s.partner_id, CAST(p.created_at AS DATE) AS day, sum(p.amount_due) AS amt
  FROM (SELECT DISTINCT * FROM payments) p
  JOIN (SELECT DISTINCT * FROM bookings) b ON b.id = p.user_scheduling_id
  JOIN partner_slots s ON s.id = b.partner_schedule_id
  WHERE p.status = 'PAID' AND p.created_at IS NOT NULL GROUP BY 1, 2),
k AS (SELECT partner_id, day FROM c UNION SELECT partner_id, day FROM r UNION SELECT partner_id, day FROM v)
SELECT k.partner_id, k.day, coalesce(c.n, 0) AS checkins, coalesce(r.n, 0) AS reservations,
       CAST(coalesce(v.amt, 0) AS DECIMAL(20,2)) AS revenue
FROM k LEFT JOIN c USING (partner_id, day) LEFT JOIN r USING (partner_id, day)
LEFT JOIN v USING (partner_id, day)
WHERE coalesce(c.n, 0) <> 0 OR coalesce(r.n, 0) <> 0 OR coalesce(v.amt, 0) <> 0
