SELECT table_name, ordinal_position AS position, column_name,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN (
    SELECT 'unopened' FROM unopened
    UNION SELECT 'opened' FROM opened
    UNION SELECT 'processed' FROM processed
    UNION SELECT 'new_l1_blocks' FROM new_l1_blocks
    UNION SELECT 'l1_transactions' FROM l1_transactions
)
