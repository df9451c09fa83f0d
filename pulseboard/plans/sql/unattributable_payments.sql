WITH p AS (SELECT DISTINCT id, amount_due, user_scheduling_id FROM payments WHERE status = 'PAID'),
b AS (SELECT DISTINCT id, partner_schedule_id FROM bookings)
SELECT p.id, p.amount_due,
       CASE WHEN p.user_scheduling_id IS NULL THEN 'no_booking'
            WHEN b.id IS NULL THEN 'unknown_booking'
            WHEN b.partner_schedule_id IS NULL THEN 'no_slot'
            WHEN s.id IS NULL THEN 'unknown_slot' END AS reason
FROM p LEFT JOIN b ON b.id = p.user_scheduling_id
LEFT JOIN partner_slots s ON s.id = b.partner_schedule_id
WHERE p.user_scheduling_id IS NULL OR b.id IS NULL OR b.partner_schedule_id IS NULL OR s.id IS NULL
