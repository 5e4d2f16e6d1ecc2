WITH valued AS (
    SELECT *, coalesce(bid, 0)::HUGEINT AS offered,
        CASE WHEN dispatch_timestamp >= decay_end_timestamp THEN 0
            WHEN dispatch_timestamp <= decay_start_timestamp THEN offered
            ELSE offered * (decay_end_timestamp - dispatch_timestamp) // (decay_end_timestamp - decay_start_timestamp)
        END AS after_decay
    FROM judged
)
SELECT epoch_ms(block_time)::DATE AS "day", lower(committer) AS committer,
    count(*) AS commitments,
    sum(if(is_slash, 0, after_decay))::DECIMAL(38, 0) AS earned_wei,
    sum(if(is_slash, 0, offered - after_decay))::DECIMAL(38, 0) AS lost_to_decay_wei,
    sum(if(is_slash, offered, 0))::DECIMAL(38, 0) AS forfeited_wei
FROM valued
GROUP BY ALL
