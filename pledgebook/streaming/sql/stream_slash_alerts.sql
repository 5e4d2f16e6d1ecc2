SELECT lower(committer) AS committer,
    epoch_ms((p.block_time // 900000 - quarters_back) * 900000) AS window_start,
    count(*) AS verdicts,
    count(*) FILTER (is_slash) AS slashes,
    avg(is_slash::INT) AS slash_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM (SELECT DISTINCT * FROM processed)) p
JOIN last_unopened USING (commitment_index)
GROUP BY ALL
HAVING slashes >= 2 AND 4 * slashes >= verdicts
