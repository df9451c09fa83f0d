WITH col AS (SELECT DISTINCT client_id, user_id FROM company_staff
             WHERE client_id IS NOT NULL AND user_id IS NOT NULL),
rs AS (SELECT * FROM risk_scores WHERE calculated_at >= DATE '2025-11-26' AND user_id IS NOT NULL),
f AS (SELECT user_id, arg_min(score, (calculated_at, id)) AS old_score,
             arg_min(score, (-epoch(calculated_at), id)) AS new_score
      FROM rs GROUP BY 1),
m AS (SELECT col.client_id, CAST(CAST(floor(10.0 * (sum(f.old_score)) / (count(*))) AS BIGINT) + CASE WHEN 2 * (10 * (sum(f.old_score)) - (count(*)) * CAST(floor(10.0 * (sum(f.old_score)) / (count(*))) AS BIGINT)) > (count(*)) THEN 1 WHEN 2 * (10 * (sum(f.old_score)) - (count(*)) * CAST(floor(10.0 * (sum(f.old_score)) / (count(*))) AS BIGINT)) = (count(*)) AND CAST(floor(10.0 * (sum(f.old_score)) / (count(*))) AS BIGINT) % 2 <> 0 THEN 1 ELSE 0 END AS DOUBLE) / 10 AS o,
             CAST(CAST(floor(10.0 * (sum(f.new_score)) / (count(*))) AS BIGINT) + CASE WHEN 2 * (10 * (sum(f.new_score)) - (count(*)) * CAST(floor(10.0 * (sum(f.new_score)) / (count(*))) AS BIGINT)) > (count(*)) THEN 1 WHEN 2 * (10 * (sum(f.new_score)) - (count(*)) * CAST(floor(10.0 * (sum(f.new_score)) / (count(*))) AS BIGINT)) = (count(*)) AND CAST(floor(10.0 * (sum(f.new_score)) / (count(*))) AS BIGINT) % 2 <> 0 THEN 1 ELSE 0 END AS DOUBLE) / 10 AS n
      FROM col JOIN f ON f.user_id = col.user_id GROUP BY 1),
v AS (SELECT co.id AS client_id, CAST(coalesce(m.o, 0) AS DECIMAL(10,1)) AS old_score,
             CAST(coalesce(m.n, 0) AS DECIMAL(10,1)) AS new_score
      FROM companies co LEFT JOIN m ON m.client_id = co.id)
SELECT client_id, old_score, new_score, CAST(new_score - old_score AS DECIMAL(11,1)) AS delta FROM v
