SELECT tx_hash, block_number, block_hash, effective_gas_price,
    count(DISTINCT block_hash) OVER (PARTITION BY tx_hash) AS blocks_seen
FROM l1_transactions
QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY block_number DESC, block_hash DESC) = 1
