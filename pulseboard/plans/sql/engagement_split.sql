WITH col AS (SELECT DISTINCT client_id, user_id FROM company_staff
             WHERE client_id IS NOT NULL AND user_id IS NOT NULL),
act AS (SELECT DISTINCT user_id FROM visits WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00'),
c AS (SELECT col.client_id, count(*) AS n, count(act.user_id) AS a
      FROM col LEFT JOIN act ON act.user_id = col.user_id
      WHERE col.client_id IN (SELECT id FROM companies) GROUP BY 1)
SELECT client_id, 'Ativos (30d)' AS status, a AS total FROM c
UNION ALL
SELECT client_id, 'Inativos', n - a FROM c
