SELECT 1 AS step, 'Visitou o Site' AS label,
       (SELECT count(DISTINCT session_id) FROM site_events WHERE event_name = 'visitou_site') AS total
UNION ALL
SELECT 2, 'Iniciou Cadastro',
       (SELECT count(DISTINCT session_id) FROM site_events WHERE event_name = 'iniciou_cadastro')
UNION ALL
SELECT 3, 'Completou Cadastro',
       (SELECT count(DISTINCT user_id) FROM site_events WHERE event_name = 'completou_cadastro')
