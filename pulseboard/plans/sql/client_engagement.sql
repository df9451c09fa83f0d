WITH col AS (SELECT DISTINCT client_id, user_id FROM company_staff
             WHERE client_id IS NOT NULL AND user_id IS NOT NULL),
act AS (SELECT DISTINCT user_id FROM visits WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00'),
c AS (SELECT col.client_id, count(*) AS n, count(act.user_id) AS a
      FROM col LEFT JOIN act ON act.user_id = col.user_id GROUP BY 1)
SELECT co.id AS client_id, coalesce(c.n, 0) AS total_colaboradores,
       coalesce(c.a, 0) AS total_ativos_30d,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 0.0
            ELSE CAST(c.a AS DOUBLE) / CAST(c.n AS DOUBLE) * 100 END AS taxa_adesao_pct
FROM companies co LEFT JOIN c ON c.client_id = co.id
