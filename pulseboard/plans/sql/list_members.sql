SELECT id, name FROM members WHERE active ORDER BY name, id LIMIT 100
