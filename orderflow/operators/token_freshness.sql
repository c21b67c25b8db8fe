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
                              expires_at DESC NULLS LAST, granted_at DESC NULLS LAST) AS last_rank,
           min(granted_at) OVER (PARTITION BY seller_id, seq) AS seq_first_granted,
           min(seq) OVER (PARTITION BY seller_id) AS first_seq
    FROM valid
), per AS (
    SELECT seller_id, max(token_type) FILTER (WHERE last_rank = 1) AS token_type,
           max(scope) FILTER (WHERE last_rank = 1) AS scope,
           max(expires_at) FILTER (WHERE last_rank = 1) AS expires_at,
           max(granted_at) FILTER (WHERE last_rank = 1) AS last_granted,
           min(seq_first_granted) FILTER (WHERE seq = first_seq) AS first_granted
    FROM ranked GROUP BY seller_id
), next_ledger AS (
    SELECT coalesce(t.seller_id, p.seller_id) AS seller_id,
           CASE WHEN p.seller_id IS NOT NULL THEN true ELSE t.has_access END AS has_access,
           CASE WHEN p.seller_id IS NOT NULL THEN true ELSE t.has_refresh END AS has_refresh,
           CASE WHEN p.seller_id IS NOT NULL THEN p.token_type ELSE t.token_type END AS token_type,
           CASE WHEN p.seller_id IS NOT NULL THEN p.scope ELSE t.scope END AS scope,
           CASE WHEN t.seller_id IS NOT NULL THEN t.obtained_at ELSE p.first_granted END AS obtained_at,
           CASE WHEN p.seller_id IS NOT NULL THEN p.expires_at ELSE t.expires_at END AS expires_at,
           CASE WHEN p.seller_id IS NOT NULL THEN p.last_granted ELSE t.last_refresh_at END AS last_refresh_at,
           t.revoked_at AS revoked_at
    FROM token_ledger t FULL OUTER JOIN per p ON t.seller_id = p.seller_id
)
SELECT s.seller_id, l.expires_at,
       CASE WHEN coalesce(l.has_access, false) AND l.expires_at > TIMESTAMP '2026-02-12 00:01:00' THEN 'valid'
            WHEN l.seller_id IS NULL OR NOT coalesce(l.has_refresh, false) THEN 'not_connected'
            ELSE 'needs_refresh' END AS status
FROM (SELECT DISTINCT seller_id FROM order_pages) s LEFT JOIN next_ledger l USING (seller_id)
