SELECT * FROM synced_orders
