WITH targets AS (
    SELECT lower(bidder) AS bidder, txn_hash, target_block, max(bid) AS bid
    FROM opened
    WHERE NOT regexp_full_match(txn_hash, '0*')
    GROUP BY ALL
),
starts AS (
    FROM targets t ANTI JOIN targets n
        ON n.bidder = t.bidder AND n.txn_hash = t.txn_hash AND n.target_block = t.target_block - 1
),
ends AS (
    FROM targets t ANTI JOIN targets n
        ON n.bidder = t.bidder AND n.txn_hash = t.txn_hash AND n.target_block = t.target_block + 1
)
SELECT s.bidder, s.txn_hash, s.target_block AS first_target, e.target_block - s.target_block + 1 AS attempts,
    s.bid AS first_bid, e.bid AS last_bid
FROM starts s
ASOF JOIN ends e ON s.bidder = e.bidder AND s.txn_hash = e.txn_hash AND s.target_block <= e.target_block
WHERE attempts > 1
