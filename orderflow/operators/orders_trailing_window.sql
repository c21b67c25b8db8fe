SELECT *
FROM synced_orders
WHERE date_created BETWEEN TIMESTAMP '2026-02-05 00:00:00' AND TIMESTAMP '2026-02-12 00:00:00'
