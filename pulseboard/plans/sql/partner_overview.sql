WITH r AS (
  SELECT related_entity_id AS partner_id,
         CAST(CAST(floor(10.0 * (sum(rating)) / (count(*))) AS BIGINT) + CASE WHEN 2 * (10 * (sum(rating)) - (count(*)) * CAST(floor(10.0 * (sum(rating)) / (count(*))) AS BIGINT)) > (count(*)) THEN 1 WHEN 2 * (10 * (sum(rating)) - (count(*)) * CAST(floor(10.0 * (sum(rating)) / (count(*))) AS BIGINT)) = (count(*)) AND CAST(floor(10.0 * (sum(rating)) / (count(*))) AS BIGINT) % 2 <> 0 THEN 1 ELSE 0 END AS DOUBLE) / 10 AS nps_avg
  FROM feedback WHERE feedback_type = 'NPS_PARTNER' AND rating IS NOT NULL
  GROUP BY 1),
t AS (
  SELECT s.partner_id, sum(p.transferred_value) AS total
  FROM (SELECT DISTINCT * FROM payments) p
  JOIN (SELECT DISTINCT * FROM bookings) b ON b.id = p.user_scheduling_id
  JOIN partner_slots s ON s.id = b.partner_schedule_id
  WHERE p.status = 'PAID' AND p.created_at >= TIMESTAMP '2025-12-01 00:00:00'
  GROUP BY 1)
SELECT pa.id AS partner_id, CAST(coalesce(r.nps_avg, 0) AS DECIMAL(10,1)) AS nps_avg,
       CAST(coalesce(t.total, 0) AS DECIMAL(20,2)) AS total_repassado_30d
FROM partners pa LEFT JOIN r ON r.partner_id = pa.id LEFT JOIN t ON t.partner_id = pa.id
