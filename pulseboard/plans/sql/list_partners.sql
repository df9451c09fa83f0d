SELECT id, name FROM partners WHERE active ORDER BY name, id
