WITH runs AS (
    SELECT seller_id, run_id, date_trunc('second', min(fetched_at)) AS run_at
    FROM order_pages GROUP BY seller_id, run_id
)
SELECT seller_id, run_id, run_at,
       strftime(run_at - INTERVAL 7 DAY, '%Y-%m-%dT%H:%M:%S') || '.000-00:00' AS date_from,
       strftime(run_at, '%Y-%m-%dT%H:%M:%S') || '.000-00:00' AS date_to
FROM runs
