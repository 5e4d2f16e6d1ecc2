WITH outstanding AS (
    SELECT lower(o.committer) AS committer, coalesce(o.bid, 0) AS bid, o.block_time AS since, p.block_time AS until
    FROM (SELECT DISTINCT ON (commitment_index) * FROM opened ORDER BY block_number, log_index) o
    JOIN (SELECT DISTINCT ON (commitment_index) * FROM processed ORDER BY block_number, log_index) p
        USING (commitment_index)
    WHERE p.block_time > o.block_time
),
levels AS (
    SELECT i.committer, instant, sum(bid) AS bids, count(*) AS commitments
    FROM (SELECT DISTINCT committer, since AS instant FROM outstanding) i
    JOIN outstanding o ON o.committer = i.committer AND since <= instant AND instant < until
    GROUP BY ALL
)
SELECT committer, max(bids) AS peak_bid_wei, first(instant ORDER BY bids DESC, instant) AS peak_time,
    max(commitments) AS peak_commitments
FROM levels
GROUP BY committer
