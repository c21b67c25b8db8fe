WITH g AS (
    SELECT DISTINCT * FROM token_grants
), c AS (
    SELECT *, TRY_CAST(regexp_replace(seller_ref, '[^0-9]', '', 'g') AS BIGINT) AS sid FROM g
)
SELECT seq, sid AS seller_id, granted_at, token_type, scope,
       granted_at + to_seconds(CASE WHEN expires_in > 0 THEN expires_in ELSE 3600 END) AS expires_at
FROM c
WHERE sid IS NOT NULL AND sid <> 0 AND coalesce(has_access, false) AND coalesce(has_refresh, false)
