SELECT commitment_index, target_block, tx_hash
FROM named
WHERE target_block > (
    SELECT coalesce(max(block_number) + 1, 0) FROM l1_transactions
    WHERE epoch_ms(block_time * 1000) < TIMESTAMP '2025-04-01'
)
