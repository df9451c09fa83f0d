WITH col AS (SELECT DISTINCT client_id, user_id FROM company_staff
             WHERE client_id IS NOT NULL AND user_id IS NOT NULL),
act AS (SELECT DISTINCT user_id FROM visits WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00'),
rev AS (
  SELECT b.user_id, sum(p.amount_due) AS r
  FROM (SELECT DISTINCT * FROM payments) p
  JOIN (SELECT DISTINCT * FROM bookings) b ON b.id = p.user_scheduling_id
  WHERE p.status = 'PAID' AND b.user_id IN (SELECT id FROM members)
  GROUP BY 1),
cr AS (SELECT col.client_id, sum(rev.r) AS r FROM col JOIN rev ON rev.user_id = col.user_id GROUP BY 1),
ca AS (SELECT col.client_id, count(*) AS a FROM col JOIN act ON act.user_id = col.user_id GROUP BY 1)
SELECT co.id AS client_id, CAST(coalesce(cr.r, 0) AS DECIMAL(20,2)) AS total_revenue_cliente,
       coalesce(ca.a, 0) AS total_colaboradores_ativos,
       CASE WHEN coalesce(ca.a, 0) = 0 THEN 0.0 ELSE CAST(cr.r AS DOUBLE) / ca.a END
         AS custo_por_colaborador_ativo
FROM companies co LEFT JOIN cr ON cr.client_id = co.id LEFT JOIN ca ON ca.client_id = co.id
