WITH responses AS (
    SELECT 'order_pages' AS source,
           concat_ws('/', coalesce(CAST(seller_id AS VARCHAR), ''), coalesce(CAST(run_id AS VARCHAR), ''),
                     coalesce(CAST(slice AS VARCHAR), ''), coalesce(CAST(page_offset AS VARCHAR), '')) AS ref,
           fetched_at, http_status, body
    FROM (SELECT DISTINCT * FROM order_pages)
    UNION ALL
    SELECT 'order_details', CAST(order_id AS VARCHAR), fetched_at, http_status, body
    FROM (SELECT DISTINCT * FROM order_details)
), checked AS (
    SELECT *,
           CASE WHEN http_status = 403 AND json_valid(body) THEN
                json_type(body) = 'OBJECT'
                AND coalesce(json_type(body, '$.blocked_by') = 'VARCHAR', false)
                AND coalesce(json_extract_string(body, '$.blocked_by') = 'PolicyAgent', false)
                AND coalesce(json_type(body, '$.code') = 'VARCHAR', false)
                AND coalesce(starts_with(json_extract_string(body, '$.code'), 'PA_'), false)
           ELSE false END AS policy
    FROM responses
)
SELECT source, ref, fetched_at, http_status,
       CASE WHEN http_status = 403 AND policy THEN 'policy_blocked'
            WHEN http_status IN (401, 403) THEN 'auth'
            WHEN http_status = 429 THEN 'throttled'
            WHEN http_status IN (500, 502, 503, 504) THEN 'transient'
            WHEN http_status = 404 THEN 'not_found'
            WHEN http_status >= 400 THEN 'error'
            ELSE 'ok' END AS label
FROM checked
