SELECT order_id,
       strftime(date_created, '%Y-%m-%dT%H:%M:%S') || '.000-00:00' AS api_created,
       strftime(last_updated, '%Y%m%dT%H%M%SZ') AS stamp_updated
FROM synced_orders
