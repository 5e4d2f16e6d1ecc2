SELECT DISTINCT tx_hash, block_hash, block_number, from_address, to_address, gas_used
FROM l1_transactions
WHERE tx_hash IN (SELECT tx_hash FROM named)
