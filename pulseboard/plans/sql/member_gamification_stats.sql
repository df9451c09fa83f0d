WITH stamps AS (
  SELECT user_id, count(*) AS n
  FROM (SELECT DISTINCT user_id, stamp_id, achieved_at FROM achievements WHERE stamp_id IS NOT NULL)
  GROUP BY user_id
), levels AS (
  SELECT user_id, max(level_points) AS points FROM achievements WHERE level IS NOT NULL GROUP BY user_id
), minutes AS (
  SELECT user_id, sum(date_diff('microsecond', created_at, finished_at)) AS us
  FROM (SELECT DISTINCT id, user_id, created_at, finished_at FROM visits
        WHERE type = 'CHECKIN' AND status = 'FINISHED' AND finished_at IS NOT NULL
          AND created_at >= TIMESTAMP '2025-12-01')
  GROUP BY user_id
), calories AS (
  SELECT user_id, sum(value) AS value
  FROM (SELECT DISTINCT id, user_id, value FROM health_readings
        WHERE health_point = 'Calorias Queimadas' AND recorded_at >= TIMESTAMP '2025-12-01')
  GROUP BY user_id
)
SELECT m.id AS user_id,
       coalesce(s.n, 0)::BIGINT AS total_conquistas,
       coalesce(l.points, 0)::BIGINT AS total_pontos,
       coalesce(round_even(t.us / 60000000.0, 0), 0)::BIGINT AS total_minutos_ativos_30d,
       coalesce(round_even(c.value::DOUBLE, 0), 0)::BIGINT AS total_calorias_30d
FROM members m
LEFT JOIN stamps s ON s.user_id = m.id
LEFT JOIN levels l ON l.user_id = m.id
LEFT JOIN minutes t ON t.user_id = m.id
LEFT JOIN calories c ON c.user_id = m.id
