WITH m AS (
  SELECT id, min(id) OVER (PARTITION BY lower(trim(email, ' '))) AS kept_id
  FROM members WHERE trim(email, ' ') <> ''
), refs AS (
  SELECT DISTINCT 'bookings' AS t, id, user_id FROM bookings
  UNION ALL SELECT DISTINCT 'visits', id, user_id FROM visits
  UNION ALL SELECT DISTINCT 'payments', id, partner_id FROM payments
  UNION ALL SELECT DISTINCT 'feedback', id, user_id FROM feedback
  UNION ALL SELECT DISTINCT 'risk_scores', id, user_id FROM risk_scores
  UNION ALL SELECT DISTINCT 'company_staff', id, user_id FROM company_staff
  UNION ALL SELECT DISTINCT 'site_events', id, user_id FROM site_events
  UNION ALL SELECT DISTINCT 'health_readings', id, user_id FROM health_readings
  UNION ALL SELECT DISTINCT 'achievements', id, user_id FROM achievements
)
SELECT m.id AS removed_id, m.kept_id, count(refs.id) AS moved_rows
FROM m LEFT JOIN refs ON refs.user_id = m.id
WHERE m.id <> m.kept_id
GROUP BY m.id, m.kept_id
