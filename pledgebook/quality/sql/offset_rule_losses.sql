WITH compared AS (
    SELECT *,
        max(block_number) OVER (
            PARTITION BY event_name ORDER BY polled_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ) AS highest_earlier
    FROM readable
)
SELECT event_name, block_number, log_index,
    min(polled_at) AS first_polled_at,
    arg_min(highest_earlier, polled_at) - block_number AS blocks_behind,
    count(*) AS deliveries
FROM compared
GROUP BY event_name, block_number, log_index
HAVING bool_and(coalesce(block_number <= highest_earlier, false))
