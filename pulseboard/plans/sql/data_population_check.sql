SELECT 'members' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS count, count(*) > 0 AS ok, CAST(NULL AS VARCHAR) AS error FROM members
UNION ALL SELECT 'partners' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS count, count(*) > 0 AS ok, CAST(NULL AS VARCHAR) AS error FROM partners
UNION ALL SELECT 'partner_slots' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS count, count(*) > 0 AS ok, CAST(NULL AS VARCHAR) AS error FROM partner_slots
UNION ALL SELECT 'bookings' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS count, count(*) > 0 AS ok, CAST(NULL AS VARCHAR) AS error FROM bookings
UNION ALL SELECT 'payments' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS count, count(*) > 0 AS ok, CAST(NULL AS VARCHAR) AS error FROM payments
UNION ALL SELECT 'payments', 'transferred_value', count(transferred_value), count(transferred_value) > 0, NULL FROM payments
UNION ALL SELECT 'visits' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS count, count(*) > 0 AS ok, CAST(NULL AS VARCHAR) AS error FROM visits
UNION ALL SELECT 'visits', 'finished_at', count(finished_at), count(finished_at) > 0, NULL FROM visits
UNION ALL SELECT 'feedback' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS count, count(*) > 0 AS ok, CAST(NULL AS VARCHAR) AS error FROM feedback
UNION ALL SELECT 'risk_scores' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS count, count(*) > 0 AS ok, CAST(NULL AS VARCHAR) AS error FROM risk_scores
UNION ALL SELECT 'companies' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS count, count(*) > 0 AS ok, CAST(NULL AS VARCHAR) AS error FROM companies
UNION ALL SELECT 'company_staff' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS count, count(*) > 0 AS ok, CAST(NULL AS VARCHAR) AS error FROM company_staff
UNION ALL SELECT 'site_events' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS count, count(*) > 0 AS ok, CAST(NULL AS VARCHAR) AS error FROM site_events
UNION ALL SELECT 'ad_spend' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS count, count(*) > 0 AS ok, CAST(NULL AS VARCHAR) AS error FROM ad_spend
