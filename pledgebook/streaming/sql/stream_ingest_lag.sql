SELECT event_name, date_trunc('hour', polled_at) AS hour_start,
    count(*) AS deliveries,
    count(*) - count(fields) AS unreadable,
    count(*) FILTER (epoch_us(polled_at) // 1000 - block_time > 60000) AS late,
    max(epoch_us(polled_at) // 1000 - block_time) AS max_lag_ms,
    max(block_number) AS highest_block
FROM deliveries
GROUP BY ALL
