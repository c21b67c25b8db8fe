WITH g AS (
    SELECT DISTINCT * FROM token_grants
), c AS (
    SELECT *, TRY_CAST(regexp_replace(seller_ref, '[^0-9]', '', 'g') AS BIGINT) AS sid FROM g
), valid AS (
    SELECT seq, sid AS seller_id, granted_at, token_type, scope,
           granted_at + to_seconds(CASE WHEN expires_in > 0 THEN expires_in ELSE 3600 END) AS expires_at
    FROM c WHERE sid IS NOT NULL AND sid <> 0 AND coalesce(has_access, false) AND coalesce(has_refresh, false)
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY seller_id ORDER BY seq DESC, token_type DESC NULLS LAST, scope DESC NULLS LAST,
                              expires_at DESC NULLS LAST, granted_at DESC NULLS LAST) AS last_rank
    FROM valid
), per AS (
    SELECT seller_id, token_type, scope, expires_at, granted_at AS last_granted
    FROM ranked WHERE last_rank = 1
)
SELECT t.seller_id,
       CASE WHEN p.seller_id IS NOT NULL THEN true ELSE t.has_access END AS has_access,
       CASE WHEN p.seller_id IS NOT NULL THEN true ELSE t.has_refresh END AS has_refresh,
       CASE WHEN p.seller_id IS NOT NULL THEN p.token_type ELSE t.token_type END AS token_type,
       CASE WHEN p.seller_id IS NOT NULL THEN p.scope ELSE t.scope END AS scope,
       t.obtained_at,
       CASE WHEN p.seller_id IS NOT NULL THEN p.expires_at ELSE t.expires_at END AS expires_at,
       CASE WHEN p.seller_id IS NOT NULL THEN p.last_granted ELSE t.last_refresh_at END AS last_refresh_at,
       t.revoked_at
FROM token_ledger t LEFT JOIN per p ON t.seller_id = p.seller_id
