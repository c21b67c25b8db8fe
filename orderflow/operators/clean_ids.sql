WITH refs AS (
    SELECT seller_ref FROM seller_profiles
    UNION
    SELECT seller_ref FROM token_grants
), cleaned AS (
    SELECT seller_ref, regexp_replace(seller_ref, '[^0-9]', '', 'g') AS digits FROM refs
)
SELECT seller_ref, digits,
       CASE WHEN TRY_CAST(digits AS BIGINT) <> 0 THEN TRY_CAST(digits AS BIGINT) END AS seller_id,
       coalesce(TRY_CAST(digits AS BIGINT) <> 0, false) AS valid
FROM cleaned
