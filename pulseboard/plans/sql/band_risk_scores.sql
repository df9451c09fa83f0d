SELECT id, user_id, score, calculated_at,
       CASE WHEN score < 50 THEN 'Baixo' ELSE 'Médio' END AS risk_level
FROM (SELECT DISTINCT id, user_id, score, calculated_at FROM risk_scores) r
