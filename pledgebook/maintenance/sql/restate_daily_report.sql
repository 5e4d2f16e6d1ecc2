SELECT report_day AS "day",
    count(*) AS preconf_count,
    count(*) FILTER (isSlash) AS slash_count,
    coalesce(sum(bid_eth), 0) AS total_bid,
    nullif(count(*) FILTER (completed_at < TIMESTAMP '2025-04-10'), 0) AS previous_count,
    CASE WHEN previous_count IS NULL THEN 'inserted'
        WHEN previous_count <> preconf_count THEN 'updated' ELSE 'unchanged' END AS "action"
FROM view_rows
GROUP BY report_day
