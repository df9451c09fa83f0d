WITH a AS (
  SELECT user_id, CAST(created_at AS DATE) AS day, count(*) AS checkins
  FROM (SELECT DISTINCT * FROM visits) v
  WHERE type = 'CHECKIN' AND created_at >= TIMESTAMP '2025-12-01 00:00:00' AND user_id IS NOT NULL
  GROUP BY 1, 2),
u AS (SELECT DISTINCT user_id FROM a),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-12-02', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT u.user_id, d.day, coalesce(a.checkins, 0) AS checkins
FROM u CROSS JOIN d LEFT JOIN a ON a.user_id = u.user_id AND a.day = d.day
