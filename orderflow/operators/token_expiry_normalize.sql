WITH g AS (
    SELECT DISTINCT * FROM token_grants
), c AS (
    SELECT *, TRY_CAST(regexp_replace(seller_ref, '[^0-9]', '', 'g') AS BIGINT) AS sid,
           CASE WHEN regexp_full_match(expires_at_epoch, '\s*[+-]?[0-9]+\s*')
                THEN TRY_CAST(trim(expires_at_epoch) AS BIGINT) END AS epoch
    FROM g
)
SELECT seq, sid AS seller_id, granted_at, token_type, scope,
       CASE WHEN epoch IS NOT NULL THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(epoch)
            ELSE granted_at + to_seconds(CASE WHEN expires_in IS NULL OR expires_in = 0 THEN 3600 ELSE expires_in END)
       END AS expires_at,
       CASE WHEN epoch IS NOT NULL THEN 'epoch' ELSE 'expires_in' END AS form
FROM c
WHERE sid IS NOT NULL AND sid <> 0 AND coalesce(has_access, false) AND coalesce(has_refresh, false)
