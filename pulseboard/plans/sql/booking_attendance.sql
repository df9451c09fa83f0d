WITH b AS (
  SELECT DISTINCT b.id, b.user_id, s.partner_id, b.scheduled_at, b.status
  FROM bookings b LEFT JOIN partner_slots s ON s.id = b.partner_schedule_id
)
SELECT id AS booking_id, user_id, partner_id, scheduled_at, status,
       EXISTS (SELECT 1 FROM visits v WHERE v.type = 'CHECKIN' AND v.user_id = b.user_id
               AND v.partner_id = b.partner_id AND v.created_at::DATE = b.scheduled_at) AS attended
FROM b
