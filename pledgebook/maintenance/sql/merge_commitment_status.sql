SELECT commitment_index, u.committer, o.bidder, o.bid, p.is_slash,
    CASE WHEN p.is_slash THEN 'slashed' WHEN NOT p.is_slash THEN 'honoured'
        WHEN o.block_number IS NOT NULL THEN 'opened' ELSE 'unopened' END AS status
FROM last_unopened u
FULL JOIN last_opened o USING (commitment_index)
FULL JOIN last_processed p USING (commitment_index)
