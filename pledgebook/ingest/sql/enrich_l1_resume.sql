WITH first_run AS (
    SELECT DISTINCT tx_hash, block_hash, block_number FROM l1_transactions
    WHERE epoch_ms(block_time * 1000) < TIMESTAMP '2025-04-01'
        AND tx_hash IN (SELECT tx_hash FROM named WHERE epoch_ms(block_time) < TIMESTAMP '2025-04-01')
)
SELECT *, 1 AS run_number FROM first_run
UNION ALL
SELECT DISTINCT tx_hash, block_hash, block_number, 2 FROM l1_transactions
WHERE tx_hash IN (SELECT tx_hash FROM named EXCEPT SELECT tx_hash FROM first_run)
