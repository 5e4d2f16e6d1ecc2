WITH heads AS (
    SELECT DISTINCT ON (block_time) block_time * 1000 AS head_time, block_number, base_fee_per_gas
    FROM l1_transactions
    ORDER BY block_number DESC, base_fee_per_gas DESC
)
SELECT commitment_index, h.block_number AS head_block, h.base_fee_per_gas,
    dispatch_timestamp - head_time AS age_ms, target_block - h.block_number AS blocks_ahead
FROM last_opened ASOF LEFT JOIN heads h ON dispatch_timestamp >= head_time
