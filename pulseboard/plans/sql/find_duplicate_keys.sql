SELECT 'members' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM members WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'members', 'email', email, count(*) FROM members WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'members', 'registry_code', registry_code, count(*) FROM members WHERE registry_code IS NOT NULL GROUP BY registry_code HAVING count(*) > 1
UNION ALL SELECT 'partners', 'id', CAST(id AS VARCHAR), count(*) FROM partners GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'partners', 'email', email, count(*) FROM partners WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'partners', 'registry_code', registry_code, count(*) FROM partners WHERE registry_code IS NOT NULL GROUP BY registry_code HAVING count(*) > 1
UNION ALL SELECT 'partner_slots', 'id', CAST(id AS VARCHAR), count(*) FROM partner_slots GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'bookings', 'id', CAST(id AS VARCHAR), count(*) FROM bookings GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'bookings', 'user_id,scheduled_at,hour,minute', concat_ws('|', CAST(user_id AS VARCHAR), strftime(scheduled_at, '%Y-%m-%d'), hour, minute), count(*) FROM bookings WHERE user_id IS NOT NULL AND scheduled_at IS NOT NULL AND hour IS NOT NULL AND minute IS NOT NULL GROUP BY user_id, scheduled_at, hour, minute HAVING count(*) > 1
UNION ALL SELECT 'payments', 'id', CAST(id AS VARCHAR), count(*) FROM payments GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'visits', 'id', CAST(id AS VARCHAR), count(*) FROM visits GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'feedback', 'id', CAST(id AS VARCHAR), count(*) FROM feedback GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'risk_scores', 'id', CAST(id AS VARCHAR), count(*) FROM risk_scores GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'risk_scores', 'user_id,calculated_at', concat_ws('|', CAST(user_id AS VARCHAR), strftime(calculated_at, '%Y-%m-%d')), count(*) FROM risk_scores WHERE user_id IS NOT NULL AND calculated_at IS NOT NULL GROUP BY user_id, calculated_at HAVING count(*) > 1
UNION ALL SELECT 'companies', 'id', CAST(id AS VARCHAR), count(*) FROM companies GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'companies', 'cnpj', cnpj, count(*) FROM companies WHERE cnpj IS NOT NULL GROUP BY cnpj HAVING count(*) > 1
UNION ALL SELECT 'company_staff', 'id', CAST(id AS VARCHAR), count(*) FROM company_staff GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'company_staff', 'client_id,user_id', concat_ws('|', CAST(client_id AS VARCHAR), CAST(user_id AS VARCHAR)), count(*) FROM company_staff WHERE client_id IS NOT NULL AND user_id IS NOT NULL GROUP BY client_id, user_id HAVING count(*) > 1
UNION ALL SELECT 'site_events', 'id', CAST(id AS VARCHAR), count(*) FROM site_events GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'ad_spend', 'id', CAST(id AS VARCHAR), count(*) FROM ad_spend GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'ad_spend', 'date', strftime(date, '%Y-%m-%d'), count(*) FROM ad_spend WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
