SELECT DISTINCT s.user_id, s.client_id
FROM company_staff s JOIN members m ON m.id = s.user_id
WHERE s.client_id IS NOT NULL AND s.user_id IS NOT NULL AND m.active
