SELECT commitmentIndex, block_hash_l1,
    concat_ws(',',
        if(bid IS NULL, 'bid', NULL),
        if(to_l1 IS NULL, 'to_l1', NULL),
        if(parent_beacon_block_root IS NULL, 'parent_beacon_block_root', NULL),
        if(max_priority_fee_per_gas_l1 IS NULL, 'max_priority_fee_per_gas_l1', NULL),
        if(max_fee_per_gas_l1 IS NULL, 'max_fee_per_gas_l1', NULL),
        if(effective_gas_price_l1 IS NULL, 'effective_gas_price_l1', NULL),
        if(gas_used_l1 IS NULL, 'gas_used_l1', NULL),
        if(bid_eth IS NULL, 'bid_eth', NULL),
        if(decayed_bid_eth IS NULL, 'decayed_bid_eth', NULL),
        if(builder_graffiti IS NULL, 'builder_graffiti', NULL)
    ) AS null_fields
FROM view_rows
WHERE null_fields <> ''
