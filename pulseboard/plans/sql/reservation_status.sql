SELECT s.partner_id, b.status, count(*) AS total
FROM (SELECT DISTINCT * FROM bookings) b JOIN partner_slots s ON s.id = b.partner_schedule_id
GROUP BY 1, 2
