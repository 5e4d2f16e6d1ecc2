SELECT past_days, committer,
    count(*) AS preconf_count,
    count(DISTINCT bidder) AS bidders,
    avg(isSlash::INT) AS slash_rate,
    coalesce(sum(bid_eth), 0) AS total_bid,
    (rank() OVER (PARTITION BY past_days ORDER BY count(*) DESC))::INT AS place
FROM (VALUES (1), (7), (30)) spans (past_days)
JOIN view_rows ON "date" >= TIMESTAMP '2025-04-15' - to_days(past_days)
GROUP BY past_days, committer
