WITH instants AS (
    SELECT lower(bidder) AS bidder, block_time, count(*) AS logs, coalesce(sum(bid), 0) AS bids
    FROM (SELECT DISTINCT * FROM opened)
    GROUP BY ALL
),
paused AS (
    SELECT *, block_time - lag(block_time) OVER (PARTITION BY bidder ORDER BY block_time) AS pause FROM instants
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY bidder ORDER BY block_time) AS number FROM paused
)
SELECT bidder, min(block_time) AS first_time, max(block_time) AS last_time,
    sum(logs)::BIGINT AS logs, sum(bids) AS total_bid_wei
FROM numbered
GROUP BY bidder, number
