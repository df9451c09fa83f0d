SELECT count(DISTINCT user_id) FILTER (WHERE created_at >= TIMESTAMP '2025-12-30 00:00:00') AS dau,
       count(DISTINCT user_id) FILTER (WHERE created_at >= TIMESTAMP '2025-12-24 00:00:00') AS wau,
       count(DISTINCT user_id) FILTER (WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00') AS mau
FROM visits
