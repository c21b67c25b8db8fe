WITH g AS (
    SELECT DISTINCT * FROM token_grants
), c AS (
    SELECT *, TRY_CAST(regexp_replace(seller_ref, '[^0-9]', '', 'g') AS BIGINT) AS sid FROM g
)
SELECT seq, seller_ref, granted_at,
       CASE WHEN sid IS NULL OR sid = 0 THEN 'bad_seller' ELSE 'missing_tokens' END AS reason
FROM c
WHERE sid IS NULL OR sid = 0 OR NOT (coalesce(has_access, false) AND coalesce(has_refresh, false))
