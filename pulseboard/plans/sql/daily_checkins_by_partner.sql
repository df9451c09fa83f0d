WITH d AS (
  SELECT partner_id, CAST(created_at AS DATE) AS day, count(*) AS total_checkins
  FROM (SELECT DISTINCT * FROM visits) v
  WHERE type = 'CHECKIN' AND partner_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY 1, 2)
SELECT partner_id, day, total_checkins FROM (
  SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY day DESC) AS rn FROM d)
WHERE rn <= 30
