WITH gone AS (SELECT id FROM members WHERE id NOT IN (SELECT user_id FROM visits WHERE user_id IS NOT NULL)),
b AS (SELECT DISTINCT * FROM bookings), v AS (SELECT DISTINCT * FROM visits),
p AS (SELECT DISTINCT * FROM payments),
db AS (SELECT id FROM b WHERE user_id IN (SELECT id FROM gone)),
dv AS (SELECT id FROM v WHERE user_id IN (SELECT id FROM gone))
SELECT 'members' AS table_name, (SELECT count(*) FROM gone) AS deleted, 0 AS nulled, 0 AS blocking
UNION ALL SELECT 'bookings', (SELECT count(*) FROM db), 0, 0
UNION ALL SELECT 'visits', (SELECT count(*) FROM dv), 0, 0
UNION ALL SELECT 'payments', 0,
  (SELECT count(*) FROM p WHERE user_scheduling_id IN (SELECT id FROM db) OR user_time_id IN (SELECT id FROM dv)),
  (SELECT count(*) FROM p WHERE partner_id IN (SELECT id FROM gone))
UNION ALL SELECT 'feedback', (SELECT count(*) FROM feedback WHERE user_id IN (SELECT id FROM gone)), 0, 0
UNION ALL SELECT 'risk_scores', (SELECT count(*) FROM risk_scores WHERE user_id IN (SELECT id FROM gone)), 0, 0
UNION ALL SELECT 'company_staff', (SELECT count(*) FROM company_staff WHERE user_id IN (SELECT id FROM gone)), 0, 0
UNION ALL SELECT 'site_events', 0,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM site_events) s WHERE user_id IN (SELECT id FROM gone)), 0
