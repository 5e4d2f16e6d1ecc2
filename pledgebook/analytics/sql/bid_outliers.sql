WITH bids AS (SELECT DISTINCT lower(bidder) AS bidder, bid_hash, bid FROM opened WHERE bid > 0),
medians AS (
    SELECT bidder, list(bid ORDER BY bid)[(count(*) + 1) // 2] AS median_bid
    FROM bids
    GROUP BY bidder
    HAVING count(*) >= 5
)
SELECT bidder, bid_hash, bid, median_bid, bid::DOUBLE / median_bid::DOUBLE AS ratio
FROM bids JOIN medians USING (bidder)
WHERE bid > 5 * median_bid
