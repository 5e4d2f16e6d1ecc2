SELECT * EXCLUDE (txn_hash, report_day, completed_at) REPLACE (
    if(decay_multiplier < 0, 0, decay_multiplier) AS decay_multiplier,
    if(decay_multiplier < 0, 0, decay_multiplier) * bid_eth AS decayed_bid_eth
)
FROM combinations
WHERE txnHash = if(starts_with(txn_hash, '0x'), txn_hash, '0x' || txn_hash)
