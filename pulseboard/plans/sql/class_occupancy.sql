SELECT s.id AS slot_id, b.scheduled_at AS day, s.partner_id, s.slot_limit, count(DISTINCT b.user_id) AS booked,
       CASE WHEN s.slot_limit <> 0 THEN count(DISTINCT b.user_id)::DOUBLE / s.slot_limit * 100 END AS fill_pct,
       count(DISTINCT b.user_id) > s.slot_limit AS overbooked
FROM bookings b JOIN partner_slots s ON s.id = b.partner_schedule_id
WHERE b.status = 'CONFIRMED' AND b.user_id IS NOT NULL
GROUP BY s.id, b.scheduled_at, s.partner_id, s.slot_limit
