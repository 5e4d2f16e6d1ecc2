SELECT commitment_index, lower(committer) AS committer,
    CASE WHEN is_slash AND landed_block = target_block THEN 'slashed_but_included'
        WHEN NOT is_slash AND landed_block IS DISTINCT FROM target_block THEN 'missed_but_spared' END AS finding,
    target_block, landed_block, bid
FROM judged LEFT JOIN landed USING (tx_hash)
WHERE NOT contains(txn_hash, ',') AND finding IS NOT NULL
