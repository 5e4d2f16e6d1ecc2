SELECT *, preconf_txs / nullif(sum(preconf_txs) OVER (PARTITION BY "day"), 0) AS preconf_share
FROM (
    SELECT epoch_ms(block_time * 1000)::DATE AS "day",
        coalesce(builder_graffiti, '') AS builder_graffiti,
        count(DISTINCT block_hash) AS blocks,
        count(DISTINCT block_hash) FILTER (is_preconf) AS preconf_blocks,
        count(DISTINCT tx_hash) FILTER (is_preconf) AS preconf_txs
    FROM (SELECT *, tx_hash IN (SELECT tx_hash FROM named) AS is_preconf FROM tagged_l1)
    GROUP BY ALL
)
