SELECT id, name FROM companies WHERE active ORDER BY name, id
