SELECT * FROM synced_orders ORDER BY order_id LIMIT 50 OFFSET 0
