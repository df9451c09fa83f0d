-- Values that equal a code but for case and outer white space (the kinds found in the tables).
WITH codes(table_name, column_name, code) AS (VALUES
  ('payments', 'status', 'PAID'), ('bookings', 'status', 'CONFIRMED'), ('bookings', 'status', 'CANCELED'),
  ('bookings', 'status', 'NO-SHOW'), ('visits', 'type', 'CHECKIN'), ('visits', 'status', 'FINISHED'),
  ('feedback', 'feedback_type', 'NPS_PARTNER'), ('risk_scores', 'risk_level', 'Baixo'),
  ('risk_scores', 'risk_level', 'Médio'), ('risk_scores', 'risk_level', 'Alto'),
  ('site_events', 'event_name', 'visitou_site'), ('site_events', 'event_name', 'iniciou_cadastro'),
  ('site_events', 'event_name', 'completou_cadastro'), ('health_readings', 'health_point', 'Calorias Queimadas')
), stored AS (
  SELECT 'payments' AS table_name, 'status' AS column_name, id, status AS stored_value FROM payments
  UNION ALL SELECT 'bookings', 'status', id, status FROM bookings
  UNION ALL SELECT 'visits', 'type', id, type FROM visits
  UNION ALL SELECT 'visits', 'status', id, status FROM visits
  UNION ALL SELECT 'feedback', 'feedback_type', id, feedback_type FROM feedback
  UNION ALL SELECT 'risk_scores', 'risk_level', id, risk_level FROM risk_scores
  UNION ALL SELECT 'site_events', 'event_name', id, event_name FROM site_events
  UNION ALL SELECT 'health_readings', 'health_point', id, health_point FROM health_readings
)
SELECT table_name, column_name, stored_value, code, COUNT(DISTINCT id) AS row_count
FROM stored JOIN codes USING (table_name, column_name)
WHERE stored_value <> code
  AND lower(trim(stored_value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) = lower(code)
GROUP BY ALL
