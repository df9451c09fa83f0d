WITH paid AS (
  SELECT DISTINCT id, user_scheduling_id, amount_due, value_obtained, transferred_value
  FROM payments WHERE status = 'PAID'
), b AS (
  SELECT DISTINCT b.id, b.status, s.partner_id
  FROM bookings b LEFT JOIN partner_slots s ON s.id = b.partner_schedule_id
), p AS (
  SELECT paid.*, b.status AS booking, b.partner_id FROM paid LEFT JOIN b ON b.id = paid.user_scheduling_id
)
SELECT id AS payment_id, 'repeated_charge' AS issue, partner_id, amount_due FROM p
WHERE EXISTS (SELECT 1 FROM paid q WHERE q.user_scheduling_id = p.user_scheduling_id AND q.id < p.id)
UNION ALL
SELECT id, 'canceled_booking', partner_id, amount_due FROM p WHERE booking = 'CANCELED'
UNION ALL
SELECT id, 'missing_share', partner_id, amount_due FROM p WHERE value_obtained IS NULL OR transferred_value IS NULL
UNION ALL
SELECT id, 'wrong_share', partner_id, amount_due FROM p WHERE value_obtained + transferred_value <> amount_due
