SELECT count(*) AS preconf_count,
    coalesce(sum(bid_eth), 0) / count(*) AS average_bid,
    coalesce(sum(bid_eth), 0) AS total_bid,
    coalesce(sum(decayed_bid_eth), 0) AS total_decayed_bid,
    count(*) FILTER (isSlash) AS slash_count,
    bidder AS group_by_value
FROM view_rows
GROUP BY bidder
