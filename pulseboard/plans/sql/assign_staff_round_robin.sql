WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS i FROM (SELECT DISTINCT id FROM members)),
c AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS j FROM (SELECT DISTINCT id FROM companies)),
n AS (SELECT count(*) AS k FROM c)
SELECT m.id AS user_id, c.id AS client_id
FROM m, n JOIN c ON true WHERE n.k > 0 AND c.j = m.i % n.k
