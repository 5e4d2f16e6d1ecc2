WITH deposits AS (
    SELECT if(json_type(fields, 'account') = 'VARCHAR', lower(fields ->> 'account'), NULL) AS bidder, block_time,
        try_cast(regexp_extract(json_extract(fields, 'amount'), '^-?\d+$') AS DECIMAL(20, 0)) AS amount
    FROM readable
    WHERE event_name = 'DepositMade'
    QUALIFY row_number() OVER (PARTITION BY block_number, log_index ORDER BY delivery_id) = 1
),
bids AS (
    SELECT lower(bidder) AS bidder, coalesce(bid, 0) AS bid, o.block_time AS opened_at, p.block_time AS judged_at
    FROM (SELECT DISTINCT ON (commitment_index) * FROM opened ORDER BY block_number, log_index) o
    LEFT JOIN (SELECT DISTINCT ON (commitment_index) * FROM processed ORDER BY block_number, log_index) p
        USING (commitment_index)
    WHERE judged_at IS NULL OR judged_at > opened_at
),
moves AS (
    SELECT bidder, block_time, amount, 0 AS change FROM deposits WHERE bidder IS NOT NULL AND amount IS NOT NULL
    UNION ALL SELECT bidder, opened_at, 0, bid FROM bids
    UNION ALL SELECT bidder, judged_at, 0, -bid FROM bids WHERE judged_at IS NOT NULL
)
SELECT DISTINCT bidder, block_time,
    sum(amount) OVER so_far AS deposited_wei,
    sum(change) OVER so_far AS outstanding_wei,
    greatest(outstanding_wei - deposited_wei, 0) AS shortfall_wei
FROM moves
WINDOW so_far AS (PARTITION BY bidder ORDER BY block_time)
