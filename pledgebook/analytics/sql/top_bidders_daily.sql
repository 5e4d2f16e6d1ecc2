WITH spend AS (
    SELECT epoch_ms(block_time)::DATE AS "day", lower(bidder) AS bidder,
        count(*) AS commitments, coalesce(sum(bid), 0) AS total_bid_wei
    FROM last_opened
    GROUP BY ALL
)
SELECT "day",
    (row_number() OVER (PARTITION BY "day" ORDER BY total_bid_wei DESC, bidder))::INT AS place,
    bidder, commitments, total_bid_wei,
    total_bid_wei::DOUBLE / nullif(sum(total_bid_wei) OVER (PARTITION BY "day"), 0)::DOUBLE AS share
FROM spend
QUALIFY place <= 10
