WITH per_key AS (
    SELECT 'unopened' AS table_name, count(*) AS copies, count(DISTINCT t) AS variants FROM unopened t GROUP BY commitment_index
    UNION ALL SELECT 'opened', count(*), count(DISTINCT t) FROM opened t GROUP BY commitment_index
    UNION ALL SELECT 'processed', count(*), count(DISTINCT t) FROM processed t GROUP BY commitment_index
    UNION ALL SELECT 'new_l1_blocks', count(*), count(DISTINCT t) FROM new_l1_blocks t GROUP BY l1_block_number
    UNION ALL SELECT 'l1_transactions', count(*), count(DISTINCT t) FROM l1_transactions t GROUP BY tx_hash
)
SELECT table_name,
    coalesce(sum(copies), 0)::BIGINT AS total_rows,
    coalesce(sum(variants), 0)::BIGINT AS distinct_rows,
    count(copies) AS distinct_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys,
    coalesce(max(copies), 0) AS max_rows_per_key
FROM unnest(['unopened', 'opened', 'processed', 'new_l1_blocks', 'l1_transactions']) listed (table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
