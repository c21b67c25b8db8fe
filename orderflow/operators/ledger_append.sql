WITH issued AS (
    SELECT DISTINCT state, issued_at, requester FROM issued_keys
), hashed AS (
    SELECT sha256(state) AS state_hash, issued_at, substring(coalesce(requester, ''), 1, 255) AS requester FROM issued
), first_issue AS (
    SELECT state_hash, arg_min(issued_at, issued_at) AS issued_at, arg_min(requester, issued_at) AS requester
    FROM hashed GROUP BY state_hash
)
SELECT state_hash, expires_at, requester, used_at FROM state_ledger
UNION ALL
SELECT state_hash, issued_at + INTERVAL 10 MINUTE, requester, CAST(NULL AS TIMESTAMP)
FROM first_issue
WHERE state_hash NOT IN (SELECT state_hash FROM state_ledger)
