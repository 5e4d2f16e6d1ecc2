SELECT commitment_index, lower(bidder) AS bidder,
    row_number() OVER by_log AS sequence_number,
    sum(coalesce(bid, 0)) OVER by_log AS running_bid_wei,
    sum(coalesce(bid, 0)) OVER last_24_hours AS bid_24h_wei,
    block_time - lag(block_time) OVER by_log AS gap_ms
FROM last_opened
WINDOW by_log AS (PARTITION BY lower(bidder) ORDER BY block_number, log_index),
    last_24_hours AS (PARTITION BY lower(bidder) ORDER BY block_time RANGE 86399999 PRECEDING)
