WITH timely AS (
    SELECT o.* REPLACE (u.committer AS committer), p.is_slash, l.block_number AS block_number_l1
    FROM opened o JOIN unopened u USING (commitment_index) JOIN processed p USING (commitment_index)
    JOIN l1_transactions l ON l.tx_hash = '0x' || o.txn_hash
    WHERE greatest(u.block_time, o.block_time, p.block_time, l.block_time * 1000)
        - least(u.block_time, o.block_time, p.block_time, l.block_time * 1000) <= 86400000
),
clock AS (
    SELECT greatest((SELECT max(block_time) FROM unopened), (SELECT max(block_time) FROM opened),
        (SELECT max(block_time) FROM processed), (SELECT max(block_time) * 1000 FROM l1_transactions)) AS latest
)
SELECT commitment_index, committer, bidder, is_slash, target_block, block_number_l1, epoch_ms(block_time) AS opened_at,
    bid, 'emitted' AS status
FROM timely
UNION ALL
SELECT commitment_index, NULL, bidder, NULL, target_block, NULL, epoch_ms(block_time), bid,
    if((SELECT latest FROM clock) - block_time > 86400000, 'given_up', 'pending')
FROM opened ANTI JOIN timely USING (block_number, log_index)
