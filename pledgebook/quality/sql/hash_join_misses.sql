WITH missed AS (
    SELECT commitment_index, txn_hash, lower(trim(txn_hash, ' ')) AS tidy,
        if(starts_with(tidy, '0x'), tidy, '0x' || tidy) AS repaired
    FROM last_opened
    WHERE '0x' || txn_hash NOT IN (SELECT tx_hash FROM landed)
),
explained AS (
    SELECT *, CASE
        WHEN tidy = '' THEN 'empty'
        WHEN contains(txn_hash, ',') THEN 'bundle'
        WHEN txn_hash IN (SELECT tx_hash FROM landed) THEN 'prefixed'
        WHEN repaired IN (SELECT tx_hash FROM landed) THEN 'repairable'
        WHEN regexp_full_match(txn_hash, '0+') THEN 'placeholder'
        ELSE 'not_found'
    END AS reason
    FROM missed
)
SELECT commitment_index, reason,
    CASE reason WHEN 'prefixed' THEN txn_hash WHEN 'repairable' THEN repaired END AS matched_hash
FROM explained
