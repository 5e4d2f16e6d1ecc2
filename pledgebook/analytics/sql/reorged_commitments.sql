SELECT commitment_index, lower(committer) AS committer, target_block, tx_hash, blocks_seen, first_block, landed_block,
    CASE WHEN list_contains(blocks, target_block) AND landed_block <> target_block THEN 'broke'
        WHEN first_block <> target_block AND landed_block = target_block THEN 'rescued'
        ELSE 'no_effect' END AS effect
FROM last_opened
JOIN (
    SELECT tx_hash, count(DISTINCT block_hash) AS blocks_seen, list(block_number) AS blocks,
        min(block_number) AS first_block, max(block_number) AS landed_block
    FROM l1_transactions
    GROUP BY tx_hash
) USING (tx_hash)
WHERE blocks_seen > 1
