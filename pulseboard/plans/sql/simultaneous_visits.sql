WITH v AS (
  SELECT DISTINCT id, user_id, partner_id, created_at, finished_at FROM visits
  WHERE user_id IS NOT NULL AND partner_id IS NOT NULL AND finished_at > created_at
)
SELECT a.id AS visit_id, b.id AS other_visit_id, a.user_id, a.partner_id, b.partner_id AS other_partner_id,
       (epoch_us(least(a.finished_at, b.finished_at)) - epoch_us(greatest(a.created_at, b.created_at)))
         / 60000000.0 AS minutes
FROM v a JOIN v b ON a.user_id = b.user_id AND a.id < b.id AND a.partner_id <> b.partner_id
  AND a.created_at < b.finished_at AND b.created_at < a.finished_at
