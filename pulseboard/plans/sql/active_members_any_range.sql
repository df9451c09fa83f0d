-- Distinct active members of every run of whole months, per partner and for the platform.
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m
), ranges AS (
  SELECT a.m AS first_month, b.m AS last_month FROM months a JOIN months b ON a.m <= b.m
), seen AS (
  SELECT DISTINCT partner_id, user_id, CAST(date_trunc('month', created_at) AS DATE) AS m
  FROM visits WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT partner_id, first_month, last_month, COUNT(DISTINCT user_id) AS active_members
FROM ranges JOIN seen ON m BETWEEN first_month AND last_month WHERE partner_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT NULL, first_month, last_month, COUNT(DISTINCT user_id)
FROM ranges JOIN seen ON m BETWEEN first_month AND last_month
GROUP BY ALL
