WITH counted AS (
    SELECT *, coalesce(bid, 0)::DOUBLE / 1e18 AS bid_eth,
        (decay_end_timestamp - dispatch_timestamp) / nullif(decay_end_timestamp - decay_start_timestamp, 0) AS factor
    FROM judged
    WHERE commitment_index IN (SELECT commitment_index FROM unopened)
        AND tx_hash IN (SELECT tx_hash FROM l1_transactions)
)
SELECT epoch_ms(block_time)::DATE AS "day",
    count(*) AS preconf_count,
    count(*) FILTER (is_slash) AS slash_count,
    sum(bid_eth) AS total_bid,
    sum(bid_eth * if(factor > 0, factor, 0)) AS total_decayed_bid,
    avg(bid_eth) AS average_bid
FROM counted
GROUP BY ALL
