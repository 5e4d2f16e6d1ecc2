WITH sorted AS (
    SELECT delivery_id, event_name, block_number, fields,
        CASE WHEN event_name NOT IN ('UnopenedCommitmentStored', 'OpenedCommitmentStored', 'CommitmentProcessed',
                'DepositMade', 'StakeChanged', 'DepositWithdrawn') THEN 'unlisted'
            WHEN fields IS NULL THEN 'quarantined' ELSE 'stored' END AS outcome,
        if(event_name IN ('UnopenedCommitmentStored', 'OpenedCommitmentStored', 'CommitmentProcessed'), fields, NULL) AS stage,
        if(event_name = 'OpenedCommitmentStored', fields, NULL) AS opening,
        if(event_name = 'CommitmentProcessed', fields, NULL) AS verdict,
        if(event_name IN ('DepositMade', 'DepositWithdrawn'), fields, NULL) AS transfer,
        if(event_name = 'DepositMade', fields, NULL) AS deposit,
        if(event_name = 'StakeChanged', fields, NULL) AS stake
    FROM deliveries
)
SELECT delivery_id, event_name, block_number, outcome,
    if(json_type(stage, 'commitment_index') = 'VARCHAR', stage ->> 'commitment_index', NULL) AS commitment_index,
    try_cast(regexp_extract(json_extract(opening, 'bid'), '^-?\d+$') AS DECIMAL(20, 0)) AS bid,
    if(json_type(verdict, 'is_slash') = 'BOOLEAN', (verdict ->> 'is_slash') = 'true', NULL) AS is_slash,
    if(json_type(transfer, 'account') = 'VARCHAR', transfer ->> 'account', NULL) AS account,
    try_cast(regexp_extract(json_extract(deposit, 'amount'), '^-?\d+$') AS DECIMAL(20, 0)) AS amount,
    if(json_type(deposit, 'auto_renew') = 'BOOLEAN', (deposit ->> 'auto_renew') = 'true', NULL) AS auto_renew,
    if(json_type(deposit, 'memo') = 'VARCHAR', deposit ->> 'memo', NULL) AS memo,
    if(json_type(stake, 'provider') = 'VARCHAR', stake ->> 'provider', NULL) AS provider,
    try_cast(json_extract(stake, 'share')::VARCHAR AS DOUBLE) AS share,
    if(json_type(stake, 'epochs') = 'ARRAY',
        [try_cast(regexp_extract(epoch, '^-?\d+$') AS BIGINT) FOR epoch IN json_extract(stake, '$.epochs[*]')], NULL) AS epochs,
    try_cast(regexp_extract(json_extract(stake, '$.terms.lock_days'), '^-?\d+$') AS INTEGER) AS lock_days,
    if(json_type(stake, '$.terms.tier') = 'VARCHAR', stake ->> '$.terms.tier', NULL) AS tier
FROM sorted
