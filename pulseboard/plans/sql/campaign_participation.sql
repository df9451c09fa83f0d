SELECT c.client_id, c.name, count(a.user_id) AS total_participantes
FROM challenges c
LEFT JOIN (SELECT DISTINCT user_id, challenge_id FROM achievements WHERE user_id IS NOT NULL) a
  ON a.challenge_id = c.id
WHERE c.kind = 'CAMPAIGN' AND c.client_id IS NOT NULL
GROUP BY c.client_id, c.name
