SELECT DISTINCT 'partner_slots' AS table_name, 'partner_id' AS column_name, id, partner_id AS value FROM partner_slots WHERE partner_id IS NOT NULL AND partner_id NOT IN (SELECT id FROM partners)
UNION ALL SELECT DISTINCT 'bookings', 'user_id', id, user_id FROM bookings WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM members)
UNION ALL SELECT DISTINCT 'visits', 'user_id', id, user_id FROM visits WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM members)
UNION ALL SELECT DISTINCT 'visits', 'partner_id', id, partner_id FROM visits WHERE partner_id IS NOT NULL AND partner_id NOT IN (SELECT id FROM partners)
UNION ALL SELECT DISTINCT 'payments', 'partner_id', id, partner_id FROM payments WHERE partner_id IS NOT NULL AND partner_id NOT IN (SELECT id FROM members)
UNION ALL SELECT DISTINCT 'payments', 'user_time_id', id, user_time_id FROM payments WHERE user_time_id IS NOT NULL AND user_time_id NOT IN (SELECT id FROM visits)
UNION ALL SELECT DISTINCT 'payments', 'user_scheduling_id', id, user_scheduling_id FROM payments WHERE user_scheduling_id IS NOT NULL AND user_scheduling_id NOT IN (SELECT id FROM bookings)
UNION ALL SELECT DISTINCT 'feedback', 'user_id', id, user_id FROM feedback WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM members)
UNION ALL SELECT DISTINCT 'risk_scores', 'user_id', id, user_id FROM risk_scores WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM members)
UNION ALL SELECT DISTINCT 'company_staff', 'client_id', id, client_id FROM company_staff WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM companies)
UNION ALL SELECT DISTINCT 'company_staff', 'user_id', id, user_id FROM company_staff WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM members)
UNION ALL SELECT DISTINCT 'site_events', 'user_id', id, user_id FROM site_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM members)
