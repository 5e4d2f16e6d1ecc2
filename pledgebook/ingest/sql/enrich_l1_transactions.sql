SELECT DISTINCT * FROM l1_transactions WHERE tx_hash IN (SELECT tx_hash FROM named WHERE target_block > 0)
