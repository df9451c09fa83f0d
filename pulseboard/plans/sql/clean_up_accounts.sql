WITH m AS (
  SELECT id, active, CASE WHEN trim(email, ' ') <> ''
    THEN min(id) OVER (PARTITION BY lower(trim(email, ' '))) ELSE id END AS kept_id
  FROM members
), a AS (
  SELECT kept_id, count(*) AS accounts FROM m GROUP BY kept_id
), v AS (
  SELECT m.kept_id, count(DISTINCT visits.id) AS visits
  FROM visits JOIN m ON visits.user_id = m.id GROUP BY m.kept_id
)
SELECT m.id AS user_id, CASE WHEN v.kept_id IS NULL THEN false ELSE m.active END AS active,
       a.accounts, coalesce(v.visits, 0) AS visits
FROM m JOIN a ON a.kept_id = m.id LEFT JOIN v ON v.kept_id = m.id
