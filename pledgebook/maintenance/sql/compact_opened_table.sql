SELECT epoch_ms(block_time)::DATE AS "day",
    sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after,
    min(block_number) AS first_block,
    max(block_number) AS last_block,
    coalesce(sum(bid), 0) AS total_bid_wei
FROM (SELECT *, count(*) AS copies FROM opened GROUP BY ALL)
GROUP BY ALL
