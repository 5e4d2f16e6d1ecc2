WITH winners AS (
    SELECT DISTINCT ON (l1_block_number) l1_block_number, winner
    FROM new_l1_blocks
    ORDER BY block_number DESC, log_index DESC
)
SELECT lower(o.committer) AS committer,
    CASE WHEN winner IS NULL THEN 'unrecorded' WHEN lower(winner) = lower(o.committer) THEN 'won' ELSE 'lost' END AS outcome,
    count(*) AS commitments,
    count(DISTINCT target_block) AS blocks,
    coalesce(sum(bid), 0) AS total_bid_wei
FROM last_opened o LEFT JOIN winners ON l1_block_number = target_block
GROUP BY ALL
