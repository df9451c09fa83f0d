SELECT (SELECT count(DISTINCT id) FROM members) AS total_users,
       (SELECT CAST(coalesce(sum(amount_due), 0) AS DECIMAL(20,2)) FROM (SELECT DISTINCT * FROM payments) p
        WHERE status = 'PAID') AS total_revenue,
       (SELECT count(DISTINCT id) FROM partners) AS total_partners
