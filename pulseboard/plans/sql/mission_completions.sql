SELECT c.name, count(a.user_id) AS total_completions
FROM challenges c
LEFT JOIN (SELECT DISTINCT user_id, challenge_id FROM achievements WHERE user_id IS NOT NULL) a
  ON a.challenge_id = c.id
WHERE c.kind = 'MISSION'
GROUP BY c.name
