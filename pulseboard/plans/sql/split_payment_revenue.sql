SELECT id, amount_due, CAST(round(amount_due * 0.8, 2) AS DECIMAL(10,2)) AS value_obtained,
       CAST(amount_due - CAST(round(amount_due * 0.8, 2) AS DECIMAL(10,2)) AS DECIMAL(10,2)) AS transferred_value
FROM (SELECT DISTINCT id, amount_due FROM payments) p
