SELECT 'dau_by_day' AS view,
       (SELECT count(DISTINCT CAST(created_at AS DATE)) FROM visits WHERE created_at IS NOT NULL) AS row_count
UNION ALL SELECT 'checkins_per_day',
       (SELECT count(DISTINCT CAST(created_at AS DATE)) FROM visits WHERE type = 'CHECKIN' AND created_at IS NOT NULL)
UNION ALL SELECT 'revenue_monthly',
       (SELECT count(DISTINCT date_trunc('month', created_at)) FROM payments WHERE status = 'PAID' AND created_at IS NOT NULL)
UNION ALL SELECT 'user_funnel', 3
