SELECT lower(committer) AS committer,
    CASE WHEN delay IS NULL THEN 'not_found' WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_target'
        WHEN delay = 1 THEN 'next_block' ELSE 'late' END AS outcome,
    count(*) AS commitments,
    avg(delay) AS mean_delay,
    max(delay) AS max_delay
FROM (SELECT committer, landed_block - target_block AS delay FROM last_opened LEFT JOIN landed USING (tx_hash))
GROUP BY ALL
