WITH u AS (
  SELECT user_id, count(DISTINCT CAST(created_at AS DATE)) AS n
  FROM visits
  WHERE type = 'CHECKIN' AND created_at >= TIMESTAMP '2025-12-24 00:00:00' AND user_id IS NOT NULL
  GROUP BY 1)
SELECT n AS active_days_last_7d, count(*) AS total_users FROM u GROUP BY 1 ORDER BY 1 DESC
