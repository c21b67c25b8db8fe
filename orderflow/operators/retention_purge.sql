WITH issued AS (
    SELECT DISTINCT state, issued_at, requester FROM issued_keys
), hashed AS (
    SELECT sha256(state) AS state_hash, issued_at, substring(coalesce(requester, ''), 1, 255) AS requester FROM issued
), first_issue AS (
    SELECT state_hash, min(issued_at) AS issued_at, arg_min(requester, issued_at) AS requester
    FROM hashed GROUP BY state_hash
), ledger AS (
    SELECT state_hash, expires_at, requester, used_at FROM state_ledger
    UNION ALL
    SELECT state_hash, issued_at + INTERVAL 10 MINUTE, requester, CAST(NULL AS TIMESTAMP)
    FROM first_issue WHERE state_hash NOT IN (SELECT state_hash FROM state_ledger)
), ordered AS (
    SELECT a.attempt_id, a.state_hash, a.ts,
           row_number() OVER (PARTITION BY a.state_hash ORDER BY a.ts, a.attempt_id) AS k,
           l.state_hash IS NOT NULL AND length(a.state_hash) = 64 AS known, l.expires_at, l.used_at
    FROM attempts a LEFT JOIN ledger l ON a.state_hash = l.state_hash
), decided AS (
    SELECT *, first_value(expires_at IS NOT NULL AND expires_at > ts) OVER (PARTITION BY state_hash ORDER BY k) AS first_ok
    FROM ordered
), outcomes AS (
    SELECT attempt_id, state_hash, ts,
           CASE WHEN NOT known THEN 'invalid_state'
                WHEN used_at IS NOT NULL THEN 'state_already_used'
                WHEN k = 1 AND first_ok THEN 'accepted'
                WHEN k > 1 AND first_ok THEN 'state_already_used'
                ELSE 'state_expired' END AS outcome
    FROM decided
), synced AS (
    SELECT l.state_hash, l.expires_at, l.requester, coalesce(o.ts, l.used_at) AS used_at
    FROM ledger l LEFT JOIN (SELECT state_hash, ts FROM outcomes WHERE outcome = 'accepted') o USING (state_hash)
)
SELECT * FROM synced
WHERE NOT coalesce(CASE WHEN used_at IS NOT NULL THEN used_at < TIMESTAMP '2026-01-13 00:00:00' ELSE expires_at < TIMESTAMP '2026-01-13 00:00:00' END, false)
