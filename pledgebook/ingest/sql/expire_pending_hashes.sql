SELECT *, if(blocks_overdue > 7200, 'expired', 'pending') AS status
FROM (
    SELECT tx_hash, count(DISTINCT commitment_index) AS commitments, max(target_block) AS last_target,
        (SELECT max(block_number) FROM l1_transactions) - max(target_block) AS blocks_overdue
    FROM named ANTI JOIN l1_transactions USING (tx_hash)
    GROUP BY tx_hash
)
