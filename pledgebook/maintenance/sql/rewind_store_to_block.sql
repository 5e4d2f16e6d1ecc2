WITH logs AS (
    SELECT 'unopened' AS table_name, block_number, block_time FROM unopened
    UNION ALL SELECT 'opened', block_number, block_time FROM opened
    UNION ALL SELECT 'processed', block_number, block_time FROM processed
    UNION ALL SELECT 'new_l1_blocks', block_number, block_time FROM new_l1_blocks
),
chain AS (SELECT DISTINCT * FROM l1_transactions),
-- Every stored row, with the protocol block from which on the logs give it.
stored AS (
    SELECT table_name, block_number, block_number AS given_at FROM logs
    UNION ALL
    SELECT 'l1_transactions', block_number, given_at
    FROM chain JOIN (SELECT tx_hash, min(block_number) AS given_at FROM named GROUP BY tx_hash) USING (tx_hash)
    UNION ALL
    SELECT 'commitments_view', o.block_number, greatest(u.block_number, o.block_number, p.block_number)
    FROM opened o JOIN unopened u USING (commitment_index) JOIN processed p USING (commitment_index)
    JOIN chain l ON l.tx_hash = '0x' || o.txn_hash
),
marked AS (
    SELECT *, coalesce(given_at < (SELECT min(block_number) FROM logs WHERE epoch_ms(block_time) >= '2025-04-10'), true) AS stays
    FROM stored
)
SELECT table_name, count(stays) AS rows_before, count(*) FILTER (stays) AS rows_after,
    coalesce(max(block_number) FILTER (stays) + 1, 0) AS next_block
FROM (SELECT unnest(['unopened', 'opened', 'processed', 'new_l1_blocks', 'l1_transactions', 'commitments_view']) AS table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
