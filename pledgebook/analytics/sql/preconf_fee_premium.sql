WITH tipped AS (
    SELECT *, effective_gas_price - base_fee_per_gas AS tip, tx_hash IN (SELECT tx_hash FROM named) AS is_preconf
    FROM (SELECT DISTINCT * FROM l1_transactions)
    WHERE effective_gas_price IS NOT NULL AND gas_used IS NOT NULL
)
SELECT epoch_ms(block_time * 1000)::DATE AS "day", is_preconf,
    count(*) AS transactions,
    list(tip ORDER BY tip)[(count(*) + 1) // 2] AS median_tip,
    sum(tip::HUGEINT * gas_used) / nullif(sum(gas_used), 0) AS gas_weighted_tip,
    avg((tip = 0)::INT) AS zero_tip_share
FROM tipped
GROUP BY "day", is_preconf
