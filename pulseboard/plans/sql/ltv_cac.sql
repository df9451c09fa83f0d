WITH r AS (SELECT sum(amount_due) AS rev FROM (SELECT DISTINCT * FROM payments) p WHERE status = 'PAID'),
u AS (SELECT count(DISTINCT id) AS users,
             count(DISTINCT id) FILTER (WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00') AS new_users
      FROM members),
s AS (SELECT sum(cost) AS spend FROM (SELECT DISTINCT * FROM ad_spend) a WHERE date >= DATE '2025-12-01')
SELECT coalesce(CASE WHEN users = 0 THEN NULL ELSE CAST(rev AS DOUBLE) / users END, 0.0) AS ltv,
       coalesce(CASE WHEN new_users = 0 THEN NULL ELSE CAST(spend AS DOUBLE) / new_users END, 0.0) AS cac_30d
FROM r, u, s
