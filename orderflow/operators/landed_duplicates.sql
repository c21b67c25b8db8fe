SELECT 'order_pages' AS table_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT seller_id, run_id, slice, page_offset, fetched_at, http_status, body, count(*) AS n FROM order_pages GROUP BY seller_id, run_id, slice, page_offset, fetched_at, http_status, body)
UNION ALL
SELECT 'order_details' AS table_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT order_id, fetched_at, http_status, body, count(*) AS n FROM order_details GROUP BY order_id, fetched_at, http_status, body)
UNION ALL
SELECT 'seller_profiles' AS table_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT seller_ref, run_id, fetched_at, body, count(*) AS n FROM seller_profiles GROUP BY seller_ref, run_id, fetched_at, body)
UNION ALL
SELECT 'period_lists' AS table_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT seller_id, billing_group, document_type, fetched_at, body, count(*) AS n FROM period_lists GROUP BY seller_id, billing_group, document_type, fetched_at, body)
UNION ALL
SELECT 'token_grants' AS table_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT seller_ref, seq, granted_at, has_access, has_refresh, token_type, scope, expires_at_epoch, expires_in, count(*) AS n FROM token_grants GROUP BY seller_ref, seq, granted_at, has_access, has_refresh, token_type, scope, expires_at_epoch, expires_in)
UNION ALL
SELECT 'issued_keys' AS table_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT state, issued_at, requester, count(*) AS n FROM issued_keys GROUP BY state, issued_at, requester)
