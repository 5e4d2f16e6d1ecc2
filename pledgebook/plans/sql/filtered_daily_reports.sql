SELECT request_id,
    count(*) AS preconf_count,
    coalesce(sum(bid_eth), 0) / count(*) AS average_bid,
    coalesce(sum(bid_eth), 0) AS total_bid,
    coalesce(sum(decayed_bid_eth), 0) AS total_decayed_bid,
    count(*) FILTER (isSlash) AS slash_count,
    strftime(report_day, '%Y-%m-%dT00:00:00') AS group_by_value
FROM report_requests
JOIN view_rows ON (coalesce(len(bidders), 0) = 0 OR list_contains(bidders, bidder))
    AND (coalesce(len(providers), 0) = 0 OR list_contains(providers, committer))
    AND (coalesce(past_days, 0) = 0 OR "date" >= requested_at - to_days(past_days))
GROUP BY request_id, report_day
