WITH last_unopened AS (
    FROM unopened
    QUALIFY row_number() OVER (PARTITION BY commitment_index ORDER BY block_number DESC, log_index DESC) = 1
),
last_opened AS (
    SELECT *, if(starts_with(txn_hash, '0x'), txn_hash, '0x' || txn_hash) AS tx_hash
    FROM opened
    QUALIFY row_number() OVER (PARTITION BY commitment_index ORDER BY block_number DESC, log_index DESC) = 1
),
last_processed AS (
    FROM processed
    QUALIFY row_number() OVER (PARTITION BY commitment_index ORDER BY block_number DESC, log_index DESC) = 1
),
judged AS (
    SELECT o.*, p.is_slash FROM last_opened o JOIN last_processed p USING (commitment_index)
),
named AS (
    SELECT *, if(starts_with(txn_hash, '0x'), txn_hash, '0x' || txn_hash) AS tx_hash FROM opened
),
landed AS (
    SELECT tx_hash, max(block_number) AS landed_block FROM l1_transactions GROUP BY tx_hash
),
tagged_l1 AS (
    SELECT *,
        CASE WHEN regexp_full_match(extra_data[3:], '([0-9a-fA-F]{2})*') THEN coalesce(
            try(decode(unhex(extra_data[3:]))),
            array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(extra_data[3:], '..')], '')
        ) END AS builder_graffiti
    FROM l1_transactions
),
-- The view's columns, then the report day and the time of the newest of the four joined rows.
-- A hash that was logged with its 0x is tried both as it is and with a second one. The view uses
-- only the latter spelling, the repaired view only the former.
combinations AS (
    SELECT
        o.txn_hash,
        o.commitment_index AS commitmentIndex,
        u.committer,
        u.commitment_digest AS commitmentDigest,
        o.bidder,
        p.is_slash AS isSlash,
        o.commitment_signature AS commitmentSignature,
        o.bid,
        o.target_block AS inc_block_number,
        o.bid_hash AS bidHash,
        o.decay_start_timestamp AS decayStartTimeStamp,
        o.decay_end_timestamp AS decayEndTimeStamp,
        l.tx_hash AS txnHash,
        o.reverting_tx_hashes AS revertingTxHashes,
        o.bid_signature AS bidSignature,
        o.shared_secret_key AS sharedSecretKey,
        o.block_number,
        l.block_number AS block_number_l1,
        l.extra_data AS extra_data_l1,
        l.to_address AS to_l1,
        l.from_address AS from_l1,
        l.nonce AS nonce_l1,
        l.tx_type AS type_l1,
        l.block_hash AS block_hash_l1,
        l.block_time AS timestamp_l1,
        l.base_fee_per_gas AS base_fee_per_gas_l1,
        l.gas_used_block AS gas_used_block_l1,
        l.parent_beacon_block_root,
        l.max_priority_fee_per_gas AS max_priority_fee_per_gas_l1,
        l.max_fee_per_gas AS max_fee_per_gas_l1,
        l.effective_gas_price AS effective_gas_price_l1,
        l.gas_used AS gas_used_l1,
        epoch_ms(o.block_time) AS "date",
        o.bid::DOUBLE / 1e18 AS bid_eth,
        o.multiplier * bid_eth AS decayed_bid_eth,
        o.decay_end_timestamp - o.dispatch_timestamp AS dispatch_range,
        o.multiplier AS decay_multiplier,
        l.builder_graffiti,
        epoch_ms(o.block_time + 43200000)::DATE AS report_day,
        epoch_ms(greatest(u.block_time, o.block_time, p.block_time, l.block_time * 1000)) AS completed_at
    FROM (
        SELECT *,
            unnest(if(starts_with(txn_hash, '0x'), [txn_hash], []) || ['0x' || txn_hash]) AS tx_hash,
            (decay_end_timestamp - dispatch_timestamp)::DOUBLE
                / (decay_end_timestamp - decay_start_timestamp)::DOUBLE AS multiplier
        FROM opened
    ) o
    JOIN unopened u ON u.commitment_index = o.commitment_index
    JOIN processed p ON p.commitment_index = o.commitment_index
    JOIN tagged_l1 l ON l.tx_hash = o.tx_hash
),
view_rows AS (
    SELECT * EXCLUDE (txn_hash) FROM combinations WHERE txnHash = '0x' || txn_hash
),
-- The feed, with the payload once more as "fields" if it is one complete JSON object.
deliveries AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS fields FROM event_feed
),
readable AS (
    FROM deliveries WHERE fields IS NOT NULL
)
