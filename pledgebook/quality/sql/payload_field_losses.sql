WITH declared AS (
    SELECT 'UnopenedCommitmentStored' AS event_name, column_name, column_type FROM (DESCRIBE unopened)
    UNION ALL SELECT 'OpenedCommitmentStored', column_name, column_type FROM (DESCRIBE opened)
    UNION ALL SELECT 'CommitmentProcessed', column_name, column_type FROM (DESCRIBE processed)
    UNION ALL SELECT 'NewL1Block', column_name, column_type FROM (DESCRIBE new_l1_blocks)
),
checked AS (
    SELECT event_name, column_name AS field_name,
        json_type(fields, column_name) AS kind,
        regexp_extract(json_extract(fields, column_name), '^-?\d+$') AS digits,
        CASE column_type
            WHEN 'BIGINT' THEN try_cast(digits AS BIGINT) IS NOT NULL
            WHEN 'INTEGER' THEN try_cast(digits AS INT) IS NOT NULL
            WHEN 'DECIMAL(20,0)' THEN try_cast(digits AS DECIMAL(20, 0)) IS NOT NULL
            ELSE kind = column_type
        END AS fits
    FROM readable JOIN declared USING (event_name)
    WHERE column_name NOT IN ('block_number', 'log_index', 'block_time')
)
SELECT event_name, field_name,
    count(*) FILTER (fits) AS "stored",
    count(*) FILTER (kind IS NULL) AS absent,
    count(*) FILTER (kind = 'NULL') AS sent_as_null,
    count(*) FILTER (kind != 'NULL' AND NOT fits) AS ill_typed
FROM checked
GROUP BY event_name, field_name
