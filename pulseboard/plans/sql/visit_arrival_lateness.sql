WITH v AS (SELECT DISTINCT id, created_at, updated_at FROM visits WHERE created_at IS NOT NULL),
h AS (SELECT CAST(created_at AS DATE) AS day,
             CAST(epoch_us(updated_at) - epoch_us(created_at) AS DOUBLE) / 3600000000.0 AS hours FROM v)
SELECT day, count(*) AS visits,
       count(*) FILTER (WHERE hours < 1) AS under_1h,
       count(*) FILTER (WHERE hours >= 1 AND hours < 24) AS "1h_to_24h",
       count(*) FILTER (WHERE hours >= 24 AND hours < 72) AS "24h_to_72h",
       count(*) FILTER (WHERE hours >= 72) AS over_72h,
       max(hours) AS max_delay_hours
FROM h GROUP BY day
