SELECT DISTINCT 'unopened' AS table_name FROM unopened
UNION SELECT 'opened' FROM opened
UNION SELECT 'processed' FROM processed
UNION SELECT 'new_l1_blocks' FROM new_l1_blocks
UNION SELECT 'l1_transactions' FROM l1_transactions
