SELECT coalesce(report_day::VARCHAR, 'all') AS "day",
    coalesce(v.committer, 'all') AS committer,
    coalesce(v.bidder, 'all') AS bidder,
    count(*) AS preconf_count,
    count(*) FILTER (isSlash) AS slash_count,
    coalesce(sum(bid), 0) AS total_bid_wei
FROM view_rows v
GROUP BY CUBE (report_day, v.committer, v.bidder)
HAVING count(*) > 0
