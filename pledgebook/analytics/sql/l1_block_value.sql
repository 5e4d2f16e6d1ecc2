WITH canonical AS (
    SELECT DISTINCT ON (tx_hash) * FROM l1_transactions ORDER BY block_number DESC, block_hash DESC
),
tips AS (
    SELECT block_number, count(*) AS transactions,
        coalesce(sum((effective_gas_price - base_fee_per_gas)::HUGEINT * gas_used), 0)::DECIMAL(38, 0) AS tips_wei
    FROM canonical
    GROUP BY block_number
),
honoured AS (
    SELECT c.block_number, count(*) AS n, sum(bid) AS bids
    FROM judged JOIN canonical c USING (tx_hash)
    WHERE NOT is_slash
    GROUP BY c.block_number
)
SELECT tips.*, coalesce(n, 0) AS commitments, coalesce(bids, 0) AS bids_wei,
    bids_wei::DOUBLE / nullif(bids_wei + tips_wei, 0)::DOUBLE AS bid_share
FROM tips LEFT JOIN honoured USING (block_number)
