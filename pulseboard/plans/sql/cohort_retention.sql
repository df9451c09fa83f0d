WITH c AS (SELECT id AS user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month
           FROM members WHERE created_at IS NOT NULL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month
      FROM visits WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
k AS (SELECT c.cohort_month,
             CAST((year(a.month) - year(c.cohort_month)) * 12 + (month(a.month) - month(c.cohort_month)) AS INTEGER) AS months_since,
             count(*) AS active_members
      FROM a JOIN c USING (user_id) WHERE a.month >= c.cohort_month GROUP BY 1, 2)
SELECT k.cohort_month, k.months_since, s.cohort_size, k.active_members,
       CAST(k.active_members AS DOUBLE) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM k JOIN s USING (cohort_month)
