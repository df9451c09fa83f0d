WITH m AS (SELECT id, lower(trim(email)) AS normalized_email FROM members WHERE trim(email) <> ''),
g AS (SELECT normalized_email, min(id) AS keep_id, count(*) AS accounts FROM m
      GROUP BY 1 HAVING count(*) > 1)
SELECT m.normalized_email, m.id, g.keep_id, g.accounts FROM m JOIN g USING (normalized_email)
