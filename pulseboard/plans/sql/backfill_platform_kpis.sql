WITH days AS (
  SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
), v AS (
  SELECT DISTINCT user_id, created_at::DATE AS d FROM visits WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), active AS (
  SELECT day, count(DISTINCT CASE WHEN d >= day - 1 THEN user_id END) AS dau,
         count(DISTINCT CASE WHEN d >= day - 7 THEN user_id END) AS wau, count(DISTINCT user_id) AS mau
  FROM days JOIN v ON d BETWEEN day - 30 AND day GROUP BY day
), p AS (
  SELECT DISTINCT id, amount_due, created_at::DATE AS d FROM payments WHERE status = 'PAID'
), revenue AS (
  SELECT day, sum(amount_due) AS total FROM days JOIN p ON d BETWEEN day - 30 AND day GROUP BY day
), signed AS (
  SELECT day, count(*) AS n FROM days JOIN members m ON m.created_at::DATE BETWEEN day - 30 AND day GROUP BY day
), s AS (
  SELECT DISTINCT id, date, cost FROM ad_spend
), spend AS (
  SELECT day, sum(cost) AS total FROM days JOIN s ON s.date BETWEEN day - 30 AND day GROUP BY day
), retained AS (
  SELECT day, k, 100.0::DOUBLE * count(v.user_id) / count(*) AS pct
  FROM days CROSS JOIN (VALUES (1), (7), (30)) t(k) JOIN members m ON m.created_at::DATE = day - k
  LEFT JOIN v ON v.user_id = m.id AND v.d = day
  GROUP BY day, k
)
SELECT days.day, coalesce(dau, 0)::BIGINT AS dau, coalesce(wau, 0)::BIGINT AS wau, coalesce(mau, 0)::BIGINT AS mau,
       coalesce(revenue.total, 0)::DECIMAL(20,2) AS revenue_30d, coalesce(signed.n, 0)::BIGINT AS new_members_30d,
       coalesce(spend.total::DOUBLE / signed.n, 0)::DOUBLE AS cac_30d,
       coalesce(r1.pct, 0)::DOUBLE AS retention_d1, coalesce(r7.pct, 0)::DOUBLE AS retention_d7,
       coalesce(r30.pct, 0)::DOUBLE AS retention_d30
FROM days
LEFT JOIN active USING (day) LEFT JOIN revenue USING (day) LEFT JOIN signed USING (day) LEFT JOIN spend USING (day)
LEFT JOIN retained r1 ON r1.day = days.day AND r1.k = 1
LEFT JOIN retained r7 ON r7.day = days.day AND r7.k = 7
LEFT JOIN retained r30 ON r30.day = days.day AND r30.k = 30
