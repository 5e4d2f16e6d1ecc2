WITH stages AS (
    SELECT commitment_index,
        commitment_index IN (SELECT commitment_index FROM opened) AS is_opened,
        commitment_index IN (SELECT commitment_index FROM processed) AS is_processed,
        commitment_index IN (
            SELECT commitment_index FROM opened JOIN l1_transactions ON tx_hash = '0x' || txn_hash
        ) AS has_landed
    FROM (
        SELECT commitment_index FROM unopened
        UNION SELECT commitment_index FROM opened
        UNION SELECT commitment_index FROM processed
    )
)
SELECT coalesce(lower(committer), 'unknown') AS committer,
    count(*) AS commitments,
    count(*) FILTER (is_opened) AS opened_count,
    count(*) FILTER (is_opened AND is_processed) AS processed_count,
    count(*) FILTER (is_processed AND has_landed) AS landed_count,
    count(*) FILTER (is_processed AND NOT is_opened) AS orphan_verdicts
FROM stages LEFT JOIN last_unopened USING (commitment_index)
GROUP BY ALL
