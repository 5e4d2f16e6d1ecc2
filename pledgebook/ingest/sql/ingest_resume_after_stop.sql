WITH first_run AS (FROM readable WHERE polled_at < TIMESTAMP '2025-03-25'),
offsets AS (SELECT event_name, max(block_number) + 1 AS next_block FROM first_run GROUP BY event_name)
SELECT delivery_id, event_name, block_number, log_index, 1 AS run_number FROM first_run
UNION ALL
SELECT delivery_id, event_name, block_number, log_index, 2
FROM readable LEFT JOIN offsets USING (event_name)
WHERE block_number >= coalesce(next_block, 0)
