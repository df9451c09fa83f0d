WITH h(horizon) AS (VALUES (1), (7), (30)),
today AS (SELECT DISTINCT user_id FROM visits WHERE CAST(created_at AS DATE) = DATE '2025-12-31'),
c AS (
  SELECT h.horizon, count(m.id) AS total, count(t.user_id) AS retained
  FROM h
  LEFT JOIN members m ON CAST(m.created_at AS DATE) = DATE '2025-12-31' - h.horizon
  LEFT JOIN today t ON t.user_id = m.id
  GROUP BY h.horizon)
SELECT CAST(horizon AS INTEGER) AS horizon, total, retained,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(retained AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS pct
FROM c ORDER BY horizon
