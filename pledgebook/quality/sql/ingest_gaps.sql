WITH logs AS (
    SELECT 'unopened' AS table_name, block_time, block_number FROM unopened
    UNION ALL SELECT 'opened', block_time, block_number FROM opened
    UNION ALL SELECT 'processed', block_time, block_number FROM processed
)
SELECT table_name,
    lag(block_time) OVER by_time AS gap_start,
    block_time AS gap_end,
    block_time - lag(block_time) OVER by_time AS gap_ms,
    lag(max(block_number)) OVER by_time AS last_block,
    min(block_number) AS next_block
FROM logs
GROUP BY table_name, block_time
WINDOW by_time AS (PARTITION BY table_name ORDER BY block_time)
QUALIFY gap_ms > 3600000
