WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rk
    FROM order_details
)
SELECT order_id, fetched_at, http_status,
       coalesce(http_status = 200 AND CASE WHEN json_valid(body)
                                           THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END,
                false) AS usable,
       body
FROM ranked
WHERE rk = 1
