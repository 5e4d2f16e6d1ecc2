SELECT delivery_id,
    if(fields IS NULL, 'quarantine', lower(event_name)) AS destination,
    block_number,
    if(json_type(fields, 'commitment_index') = 'VARCHAR', fields ->> 'commitment_index', NULL) AS commitment_index,
    try_cast(regexp_extract(json_extract(fields, 'bid'), '^-?\d+$') AS DECIMAL(20, 0)) AS bid,
    if(json_type(fields, 'is_slash') = 'BOOLEAN', (fields ->> 'is_slash') = 'true', NULL) AS is_slash
FROM deliveries
