SELECT 'not_null' AS kind, 'members' AS table_name, 'active' AS rule, count(*) FILTER (WHERE active IS NULL) AS violations FROM members x
UNION ALL SELECT 'not_null' AS kind, 'members' AS table_name, 'name' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM members x
UNION ALL SELECT 'not_null' AS kind, 'members' AS table_name, 'email' AS rule, count(*) FILTER (WHERE email IS NULL) AS violations FROM members x
UNION ALL SELECT 'not_null' AS kind, 'members' AS table_name, 'password' AS rule, count(*) FILTER (WHERE password IS NULL) AS violations FROM members x
UNION ALL SELECT 'max_length', 'members', 'name', count(*) FILTER (WHERE length(name) > 255) FROM members x
UNION ALL SELECT 'max_length', 'members', 'email', count(*) FILTER (WHERE length(email) > 255) FROM members x
UNION ALL SELECT 'max_length', 'members', 'password', count(*) FILTER (WHERE length(password) > 255) FROM members x
UNION ALL SELECT 'max_length', 'members', 'registry_code', count(*) FILTER (WHERE length(registry_code) > 50) FROM members x
UNION ALL SELECT 'max_length', 'members', 'phone', count(*) FILTER (WHERE length(phone) > 50) FROM members x
UNION ALL SELECT 'max_length', 'members', 'occupation', count(*) FILTER (WHERE length(occupation) > 100) FROM members x
UNION ALL SELECT 'max_length', 'members', 'sector', count(*) FILTER (WHERE length(sector) > 100) FROM members x
UNION ALL SELECT 'max_length', 'members', 'zip_code', count(*) FILTER (WHERE length(zip_code) > 20) FROM members x
UNION ALL SELECT 'max_length', 'members', 'user_type', count(*) FILTER (WHERE length(user_type) > 50) FROM members x
UNION ALL SELECT 'max_length', 'members', 'gender', count(*) FILTER (WHERE length(gender) > 1) FROM members x
UNION ALL SELECT 'not_null' AS kind, 'partners' AS table_name, 'active' AS rule, count(*) FILTER (WHERE active IS NULL) AS violations FROM partners x
UNION ALL SELECT 'not_null' AS kind, 'partners' AS table_name, 'name' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM partners x
UNION ALL SELECT 'not_null' AS kind, 'partners' AS table_name, 'email' AS rule, count(*) FILTER (WHERE email IS NULL) AS violations FROM partners x
UNION ALL SELECT 'not_null' AS kind, 'partners' AS table_name, 'verified' AS rule, count(*) FILTER (WHERE verified IS NULL) AS violations FROM partners x
UNION ALL SELECT 'not_null' AS kind, 'partners' AS table_name, 'created_at' AS rule, count(*) FILTER (WHERE created_at IS NULL) AS violations FROM partners x
UNION ALL SELECT 'max_length', 'partners', 'name', count(*) FILTER (WHERE length(name) > 255) FROM partners x
UNION ALL SELECT 'max_length', 'partners', 'email', count(*) FILTER (WHERE length(email) > 255) FROM partners x
UNION ALL SELECT 'max_length', 'partners', 'registry_code', count(*) FILTER (WHERE length(registry_code) > 20) FROM partners x
UNION ALL SELECT 'max_length', 'partners', 'phone', count(*) FILTER (WHERE length(phone) > 20) FROM partners x
UNION ALL SELECT 'max_length', 'partners', 'type', count(*) FILTER (WHERE length(type) > 1) FROM partners x
UNION ALL SELECT 'not_null' AS kind, 'partner_slots' AS table_name, 'active' AS rule, count(*) FILTER (WHERE active IS NULL) AS violations FROM partner_slots x
UNION ALL SELECT 'not_null' AS kind, 'partner_slots' AS table_name, 'recurrent' AS rule, count(*) FILTER (WHERE recurrent IS NULL) AS violations FROM partner_slots x
UNION ALL SELECT 'not_null' AS kind, 'partner_slots' AS table_name, 'partner_id' AS rule, count(*) FILTER (WHERE partner_id IS NULL) AS violations FROM partner_slots x
UNION ALL SELECT 'not_null' AS kind, 'partner_slots' AS table_name, 'created_at' AS rule, count(*) FILTER (WHERE created_at IS NULL) AS violations FROM partner_slots x
UNION ALL SELECT 'not_null' AS kind, 'bookings' AS table_name, 'active' AS rule, count(*) FILTER (WHERE active IS NULL) AS violations FROM (SELECT DISTINCT * FROM bookings) x
UNION ALL SELECT 'not_null' AS kind, 'bookings' AS table_name, 'scheduled_at' AS rule, count(*) FILTER (WHERE scheduled_at IS NULL) AS violations FROM (SELECT DISTINCT * FROM bookings) x
UNION ALL SELECT 'max_length', 'bookings', 'hour', count(*) FILTER (WHERE length(hour) > 5) FROM (SELECT DISTINCT * FROM bookings) x
UNION ALL SELECT 'max_length', 'bookings', 'minute', count(*) FILTER (WHERE length(minute) > 5) FROM (SELECT DISTINCT * FROM bookings) x
UNION ALL SELECT 'max_length', 'bookings', 'full_time', count(*) FILTER (WHERE length(full_time) > 10) FROM (SELECT DISTINCT * FROM bookings) x
UNION ALL SELECT 'max_length', 'bookings', 'status', count(*) FILTER (WHERE length(status) > 20) FROM (SELECT DISTINCT * FROM bookings) x
UNION ALL SELECT 'not_null' AS kind, 'payments' AS table_name, 'active' AS rule, count(*) FILTER (WHERE active IS NULL) AS violations FROM (SELECT DISTINCT * FROM payments) x
UNION ALL SELECT 'not_null' AS kind, 'payments' AS table_name, 'status' AS rule, count(*) FILTER (WHERE status IS NULL) AS violations FROM (SELECT DISTINCT * FROM payments) x
UNION ALL SELECT 'not_null' AS kind, 'payments' AS table_name, 'amount_due' AS rule, count(*) FILTER (WHERE amount_due IS NULL) AS violations FROM (SELECT DISTINCT * FROM payments) x
UNION ALL SELECT 'max_length', 'payments', 'status', count(*) FILTER (WHERE length(status) > 20) FROM (SELECT DISTINCT * FROM payments) x
UNION ALL SELECT 'max_length', 'payments', 'card_mask', count(*) FILTER (WHERE length(card_mask) > 50) FROM (SELECT DISTINCT * FROM payments) x
UNION ALL SELECT 'max_length', 'payments', 'external_id', count(*) FILTER (WHERE length(external_id) > 100) FROM (SELECT DISTINCT * FROM payments) x
UNION ALL SELECT 'max_length', 'payments', 'billing_type', count(*) FILTER (WHERE length(billing_type) > 50) FROM (SELECT DISTINCT * FROM payments) x
UNION ALL SELECT 'max_length', 'payments', 'payment_type', count(*) FILTER (WHERE length(payment_type) > 50) FROM (SELECT DISTINCT * FROM payments) x
UNION ALL SELECT 'max_length', 'payments', 'user_name', count(*) FILTER (WHERE length(user_name) > 255) FROM (SELECT DISTINCT * FROM payments) x
UNION ALL SELECT 'max_length', 'payments', 'reference', count(*) FILTER (WHERE length(reference) > 255) FROM (SELECT DISTINCT * FROM payments) x
UNION ALL SELECT 'not_null' AS kind, 'visits' AS table_name, 'active' AS rule, count(*) FILTER (WHERE active IS NULL) AS violations FROM (SELECT DISTINCT * FROM visits) x
UNION ALL SELECT 'max_length', 'visits', 'type', count(*) FILTER (WHERE length(type) > 20) FROM (SELECT DISTINCT * FROM visits) x
UNION ALL SELECT 'max_length', 'visits', 'status', count(*) FILTER (WHERE length(status) > 20) FROM (SELECT DISTINCT * FROM visits) x
UNION ALL SELECT 'not_null' AS kind, 'feedback' AS table_name, 'submitted_at' AS rule, count(*) FILTER (WHERE submitted_at IS NULL) AS violations FROM feedback x
UNION ALL SELECT 'max_length', 'feedback', 'feedback_type', count(*) FILTER (WHERE length(feedback_type) > 50) FROM feedback x
UNION ALL SELECT 'not_null' AS kind, 'risk_scores' AS table_name, 'score' AS rule, count(*) FILTER (WHERE score IS NULL) AS violations FROM risk_scores x
UNION ALL SELECT 'not_null' AS kind, 'risk_scores' AS table_name, 'calculated_at' AS rule, count(*) FILTER (WHERE calculated_at IS NULL) AS violations FROM risk_scores x
UNION ALL SELECT 'max_length', 'risk_scores', 'risk_level', count(*) FILTER (WHERE length(risk_level) > 50) FROM risk_scores x
UNION ALL SELECT 'not_null' AS kind, 'companies' AS table_name, 'name' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM companies x
UNION ALL SELECT 'not_null' AS kind, 'companies' AS table_name, 'active' AS rule, count(*) FILTER (WHERE active IS NULL) AS violations FROM companies x
UNION ALL SELECT 'max_length', 'companies', 'name', count(*) FILTER (WHERE length(name) > 255) FROM companies x
UNION ALL SELECT 'max_length', 'companies', 'cnpj', count(*) FILTER (WHERE length(cnpj) > 18) FROM companies x
UNION ALL SELECT 'max_length', 'company_staff', 'role', count(*) FILTER (WHERE length(role) > 50) FROM company_staff x
UNION ALL SELECT 'not_null' AS kind, 'site_events' AS table_name, 'session_id' AS rule, count(*) FILTER (WHERE session_id IS NULL) AS violations FROM (SELECT DISTINCT * FROM site_events) x
UNION ALL SELECT 'not_null' AS kind, 'site_events' AS table_name, 'event_name' AS rule, count(*) FILTER (WHERE event_name IS NULL) AS violations FROM (SELECT DISTINCT * FROM site_events) x
UNION ALL SELECT 'max_length', 'site_events', 'session_id', count(*) FILTER (WHERE length(session_id) > 255) FROM (SELECT DISTINCT * FROM site_events) x
UNION ALL SELECT 'max_length', 'site_events', 'event_name', count(*) FILTER (WHERE length(event_name) > 100) FROM (SELECT DISTINCT * FROM site_events) x
UNION ALL SELECT 'not_null' AS kind, 'ad_spend' AS table_name, 'source' AS rule, count(*) FILTER (WHERE source IS NULL) AS violations FROM (SELECT DISTINCT * FROM ad_spend) x
UNION ALL SELECT 'not_null' AS kind, 'ad_spend' AS table_name, 'cost' AS rule, count(*) FILTER (WHERE cost IS NULL) AS violations FROM (SELECT DISTINCT * FROM ad_spend) x
UNION ALL SELECT 'not_null' AS kind, 'ad_spend' AS table_name, 'date' AS rule, count(*) FILTER (WHERE date IS NULL) AS violations FROM (SELECT DISTINCT * FROM ad_spend) x
UNION ALL SELECT 'max_length', 'ad_spend', 'source', count(*) FILTER (WHERE length(source) > 100) FROM (SELECT DISTINCT * FROM ad_spend) x
