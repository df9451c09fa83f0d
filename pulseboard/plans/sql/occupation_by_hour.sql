SELECT s.partner_id, s.hour, count(*) AS total_reservas
FROM (SELECT DISTINCT * FROM bookings) b JOIN partner_slots s ON s.id = b.partner_schedule_id
WHERE s.hour IS NOT NULL
GROUP BY 1, 2 ORDER BY 2, 1
