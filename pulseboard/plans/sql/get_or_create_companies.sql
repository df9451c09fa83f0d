WITH e AS (SELECT * FROM companies WHERE created_at < TIMESTAMP '2025-01-01 00:00:00'),
b AS (SELECT * FROM companies WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00' OR created_at IS NULL),
w AS (SELECT cnpj, min(id) AS first_id FROM b WHERE cnpj IS NOT NULL GROUP BY 1),
k AS (SELECT cnpj, min(id) AS id FROM e WHERE cnpj IS NOT NULL GROUP BY 1),
mx AS (SELECT coalesce(max(id), 0) AS m FROM e),
r AS (SELECT w.cnpj, w.first_id, k.id FROM w LEFT JOIN k USING (cnpj))
SELECT cnpj, id, false AS created FROM r WHERE id IS NOT NULL
UNION ALL
SELECT cnpj, m + row_number() OVER (ORDER BY first_id) AS id, true AS created
FROM r, mx WHERE r.id IS NULL
