WITH stored AS (
    SELECT DISTINCT ON (commitment_index) * FROM unopened ORDER BY block_number, log_index
),
revealed AS (
    SELECT DISTINCT ON (commitment_index) commitment_index, block_time FROM opened ORDER BY block_number, log_index
),
verdicts AS (
    SELECT DISTINCT ON (commitment_index) * FROM processed ORDER BY block_number, log_index
),
durations AS (
    SELECT lower(committer) AS committer, 'open' AS stage, r.block_time - s.block_time AS ms
    FROM stored s JOIN revealed r USING (commitment_index)
    UNION ALL
    SELECT lower(committer), 'process', v.block_time - r.block_time
    FROM stored s JOIN revealed r USING (commitment_index) JOIN verdicts v USING (commitment_index)
)
SELECT committer, stage, count(*) AS commitments,
    list(ms ORDER BY ms)[(50 * count(*) + 99) // 100] AS p50_ms,
    list(ms ORDER BY ms)[(95 * count(*) + 99) // 100] AS p95_ms,
    list(ms ORDER BY ms)[(99 * count(*) + 99) // 100] AS p99_ms,
    max(ms) AS max_ms
FROM durations
GROUP BY committer, stage
