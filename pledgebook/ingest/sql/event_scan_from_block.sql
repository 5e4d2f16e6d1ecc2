SELECT delivery_id, block_number, block_time,
    if(json_type(fields, 'commitment_index') = 'VARCHAR', fields ->> 'commitment_index', NULL) AS commitment_index,
    if(json_type(fields, 'bidder') = 'VARCHAR', fields ->> 'bidder', NULL) AS bidder,
    try_cast(regexp_extract(json_extract(fields, 'bid'), '^-?\d+$') AS DECIMAL(20, 0)) AS bid,
    try_cast(regexp_extract(json_extract(fields, 'target_block'), '^-?\d+$') AS BIGINT) AS target_block,
    if(json_type(fields, 'txn_hash') = 'VARCHAR', fields ->> 'txn_hash', NULL) AS txn_hash,
    try_cast(regexp_extract(json_extract(fields, 'dispatch_timestamp'), '^-?\d+$') AS BIGINT) AS dispatch_timestamp,
    if(json_type(fields, 'from_address') = 'VARCHAR', fields ->> 'from_address', NULL) AS from_address,
    try_cast(regexp_extract(json_extract(fields, 'tx_type'), '^-?\d+$') AS INT) AS tx_type,
    try_cast(regexp_extract(json_extract(fields, 'gas_used'), '^-?\d+$') AS BIGINT) AS gas_used
FROM readable
WHERE event_name = 'OpenedCommitmentStored'
    AND block_number >= (SELECT (min(block_number) + max(block_number)) // 2 FROM event_feed)
