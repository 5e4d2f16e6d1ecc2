SELECT commitment_index, 'provider_changed' AS finding
FROM (SELECT commitment_index, committer FROM unopened UNION ALL SELECT commitment_index, committer FROM opened)
GROUP BY commitment_index HAVING count(DISTINCT lower(committer)) > 1
UNION ALL
SELECT commitment_index, 'bid_changed' FROM opened GROUP BY commitment_index HAVING count(DISTINCT bid) > 1
UNION ALL
SELECT commitment_index, 'verdict_reversed' FROM processed GROUP BY commitment_index HAVING count(DISTINCT is_slash) > 1
UNION ALL
SELECT DISTINCT commitment_index, 'no_decay_window' FROM opened WHERE decay_end_timestamp <= decay_start_timestamp
UNION ALL
SELECT commitment_index, 'opened_before_stored' FROM opened o JOIN unopened u USING (commitment_index)
GROUP BY commitment_index HAVING min(o.block_time) < min(u.block_time)
UNION ALL
SELECT commitment_index, 'judged_before_opened' FROM processed p JOIN opened o USING (commitment_index)
GROUP BY commitment_index HAVING min(p.block_time) < min(o.block_time)
