SELECT CAST(created_at AS DATE) AS day,
       count(DISTINCT session_id) FILTER (WHERE event_name = 'visitou_site') AS visited,
       count(DISTINCT session_id) FILTER (WHERE event_name = 'iniciou_cadastro') AS started,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'completou_cadastro') AS completed
FROM site_events
WHERE created_at IS NOT NULL
  AND ((event_name IN ('visitou_site', 'iniciou_cadastro') AND session_id IS NOT NULL)
       OR (event_name = 'completou_cadastro' AND user_id IS NOT NULL))
GROUP BY 1
