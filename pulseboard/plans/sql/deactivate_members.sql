SELECT id,
       CASE WHEN id IN (SELECT user_id FROM visits WHERE user_id IS NOT NULL) THEN active ELSE false END AS active,
       name, registry_code, email, phone, password, occupation, sector, weight, height, diabetic,
       hypertensive, birth_date, gender, zip_code, user_type, created_at, updated_at
FROM members
