WITH announced AS (
    SELECT block_number, log_index,
        if(json_type(fields, 'provider') = 'VARCHAR', lower(fields ->> 'provider'), NULL) AS provider,
        try_cast(json_extract(fields, 'share')::VARCHAR AS DOUBLE) AS share,
        if(json_type(fields, '$.terms.tier') = 'VARCHAR', fields ->> '$.terms.tier', NULL) AS tier,
        block_time AS valid_from
    FROM readable
    WHERE event_name = 'StakeChanged'
    QUALIFY row_number() OVER (PARTITION BY block_number, log_index ORDER BY delivery_id) = 1
),
changes AS (
    SELECT *, lead(valid_from) OVER in_order AS valid_to, lead([block_number, log_index]) OVER in_order AS next_log
    FROM announced
    WHERE provider IS NOT NULL AND share IS NOT NULL
    WINDOW in_order AS (PARTITION BY provider ORDER BY block_number, log_index)
)
SELECT c.* EXCLUDE (next_log), count(o.commitment_index) AS commitments, count(*) FILTER (is_slash) AS slashed,
    coalesce(sum(bid), 0) AS total_bid_wei
FROM changes c
LEFT JOIN last_opened o ON lower(o.committer) = c.provider
    AND [o.block_number, o.log_index] >= [c.block_number, c.log_index]
    AND (next_log IS NULL OR [o.block_number, o.log_index] < next_log)
LEFT JOIN last_processed p ON p.commitment_index = o.commitment_index
GROUP BY ALL
