WITH events AS (
    SELECT delivery_id, event_name,
        1 + (polled_at >= '2025-03-25')::INT + (polled_at >= '2025-04-05')::INT AS run,
        if(json_type(fields, 'commitment_index') = 'VARCHAR', fields ->> 'commitment_index', NULL) AS commitment_index,
        if(json_type(fields, 'txn_hash') = 'VARCHAR', fields ->> 'txn_hash', NULL) AS txn_hash
    FROM readable
    QUALIFY row_number() OVER (PARTITION BY event_name, block_number, log_index ORDER BY run, delivery_id) = 1
),
wanted AS (
    SELECT if(starts_with(txn_hash, '0x'), txn_hash, '0x' || txn_hash) AS tx_hash, min(run) AS run
    FROM events WHERE event_name = 'OpenedCommitmentStored' GROUP BY ALL
),
transactions AS (
    SELECT DISTINCT tx_hash, block_hash, greatest(wanted.run,
        1 + (epoch_ms(block_time * 1000) >= '2025-03-25')::INT + (epoch_ms(block_time * 1000) >= '2025-04-05')::INT) AS run
    FROM l1_transactions JOIN wanted USING (tx_hash)
)
SELECT 'event' AS kind, delivery_id, NULL::VARCHAR AS tx_hash, NULL::VARCHAR AS block_hash, run AS run_number FROM events
UNION ALL
SELECT 'transaction', NULL, tx_hash, block_hash, run FROM transactions
UNION ALL
SELECT 'view', o.delivery_id, tx_hash, block_hash, greatest(u.run, o.run, p.run, t.run)
FROM events o
JOIN events u ON u.commitment_index = o.commitment_index AND u.event_name = 'UnopenedCommitmentStored'
JOIN events p ON p.commitment_index = o.commitment_index AND p.event_name = 'CommitmentProcessed'
JOIN transactions t ON t.tx_hash = '0x' || o.txn_hash
WHERE o.event_name = 'OpenedCommitmentStored'
