WITH f AS (
    SELECT path, content, fetched_at, period_key, file_id,
           lower(coalesce(content_type, '')) AS ct, upper(coalesce(report_format, '')) AS rf,
           CASE WHEN billing_group IS NULL OR billing_group = '' THEN 'ML' ELSE upper(trim(billing_group)) END AS g,
           CASE WHEN document_type IS NULL OR document_type = '' THEN 'BILL' ELSE upper(trim(document_type)) END AS t
    FROM report_files
), fmt AS (
    SELECT *, CASE WHEN ct LIKE '%spreadsheet%' OR ct LIKE '%xlsx%' OR rf = 'XLSX' THEN 'xlsx'
                   WHEN ct LIKE '%csv%' OR ct LIKE '%text/plain%' OR rf = 'CSV' THEN 'csv'
                   ELSE 'bin' END AS format
    FROM f
)
SELECT path, format, CAST(octet_length(content) AS BIGINT) AS bytes,
       regexp_replace('sales_report_' || g || '_' || t || '_' || coalesce(period_key, '') || '_' || coalesce(file_id, '')
                      || '_' || strftime(fetched_at, '%Y%m%dT%H%M%SZ') || '.' || format,
                      '[^\pL\pN_.@-]', '_', 'g') AS file_name
FROM fmt
