WITH batched AS (
    SELECT *, polled_at::DATE = min(polled_at::DATE) OVER (PARTITION BY event_name) AS is_first FROM readable
),
present AS (
    SELECT event_name, is_first, polled_at, unnest(list_distinct(json_keys(fields))) AS field_name FROM batched
)
SELECT event_name, field_name,
    bool_or(is_first) AS in_schema,
    count(*) FILTER (is_first) AS first_batch_rows,
    count(*) FILTER (NOT is_first) AS later_rows,
    (SELECT count(*) FROM batched b WHERE b.event_name = p.event_name AND NOT b.is_first)
        - count(*) FILTER (NOT is_first) AS later_rows_without,
    min(polled_at) AS first_seen
FROM present p
GROUP BY event_name, field_name
