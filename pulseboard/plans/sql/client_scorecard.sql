WITH e AS (
  WITH col AS (SELECT DISTINCT client_id, user_id FROM company_staff
               WHERE client_id IS NOT NULL AND user_id IS NOT NULL),
  act AS (SELECT DISTINCT user_id FROM visits WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00'),
  c AS (SELECT col.client_id, count(*) AS n, count(act.user_id) AS a
        FROM col LEFT JOIN act ON act.user_id = col.user_id GROUP BY 1)
  SELECT co.id AS client_id, coalesce(c.n, 0) AS total_colaboradores,
         coalesce(c.a, 0) AS total_ativos_30d,
         CASE WHEN coalesce(c.n, 0) = 0 THEN 0.0
              ELSE CAST(c.a AS DOUBLE) / CAST(c.n AS DOUBLE) * 100 END AS taxa_adesao_pct
  FROM companies co LEFT JOIN c ON c.client_id = co.id),
c AS (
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
  FROM companies co LEFT JOIN cr ON cr.client_id = co.id LEFT JOIN ca ON ca.client_id = co.id),
r AS (
  WITH col AS (SELECT DISTINCT client_id, user_id FROM company_staff
               WHERE client_id IS NOT NULL AND user_id IS NOT NULL),
  rs AS (SELECT * FROM risk_scores WHERE calculated_at >= DATE '2025-11-26' AND user_id IS NOT NULL),
  f AS (SELECT user_id, arg_min(score, (calculated_at, id)) AS old_score,
               arg_min(score, (-epoch(calculated_at), id)) AS new_score
        FROM rs GROUP BY 1),
  m AS (SELECT col.client_id, CAST(CAST(floor(10.0 * (sum(f.old_score)) / (count(*))) AS BIGINT) + CASE WHEN 2 * (10 * (sum(f.old_score)) - (count(*)) * CAST(floor(10.0 * (sum(f.old_score)) / (count(*))) AS BIGINT)) > (count(*)) THEN 1 WHEN 2 * (10 * (sum(f.old_score)) - (count(*)) * CAST(floor(10.0 * (sum(f.old_score)) / (count(*))) AS BIGINT)) = (count(*)) AND CAST(floor(10.0 * (sum(f.old_score)) / (count(*))) AS BIGINT) % 2 <> 0 THEN 1 ELSE 0 END AS DOUBLE) / 10 AS o,
               CAST(CAST(floor(10.0 * (sum(f.new_score)) / (count(*))) AS BIGINT) + CASE WHEN 2 * (10 * (sum(f.new_score)) - (count(*)) * CAST(floor(10.0 * (sum(f.new_score)) / (count(*))) AS BIGINT)) > (count(*)) THEN 1 WHEN 2 * (10 * (sum(f.new_score)) - (count(*)) * CAST(floor(10.0 * (sum(f.new_score)) / (count(*))) AS BIGINT)) = (count(*)) AND CAST(floor(10.0 * (sum(f.new_score)) / (count(*))) AS BIGINT) % 2 <> 0 THEN 1 ELSE 0 END AS DOUBLE) / 10 AS n
        FROM col JOIN f ON f.user_id = col.user_id GROUP BY 1),
  v AS (SELECT co.id AS client_id, CAST(coalesce(m.o, 0) AS DECIMAL(10,1)) AS old_score,
               CAST(coalesce(m.n, 0) AS DECIMAL(10,1)) AS new_score
        FROM companies co LEFT JOIN m ON m.client_id = co.id)
  SELECT client_id, old_score, new_score, CAST(new_score - old_score AS DECIMAL(11,1)) AS delta FROM v)
SELECT e.client_id, e.total_colaboradores, e.total_ativos_30d, e.taxa_adesao_pct,
       c.total_revenue_cliente, c.custo_por_colaborador_ativo, r.old_score, r.new_score, r.delta
FROM e JOIN c USING (client_id) JOIN r USING (client_id)
