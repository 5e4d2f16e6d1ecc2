SELECT block_number, log_index, commitment_index,
    bid::DOUBLE / 1e18 AS bid_eth,
    decay_end_timestamp - decay_start_timestamp AS decay_range,
    decay_end_timestamp - dispatch_timestamp AS dispatch_range,
    dispatch_range::DOUBLE / decay_range::DOUBLE AS decay_multiplier,
    if(decay_multiplier < 0, 0, decay_multiplier) AS floored_multiplier,
    bid_eth * decay_multiplier AS decayed_bid_eth,
    bid_eth * floored_multiplier AS floored_bid_eth
FROM (SELECT DISTINCT * FROM opened)
