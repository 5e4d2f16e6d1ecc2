WITH offsets AS (
    SELECT event_name, max(block_number) + 1 AS next_block
    FROM readable
    WHERE polled_at < TIMESTAMP '2025-03-25'
    GROUP BY event_name
)
SELECT min(delivery_id) AS delivery_id, event_name, block_number, log_index
FROM readable LEFT JOIN offsets USING (event_name)
WHERE block_number < coalesce(next_block, 0)
GROUP BY event_name, block_number, log_index
HAVING min(polled_at) >= TIMESTAMP '2025-03-25'
