WITH RECURSIVE edges AS (
    SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS part
    FROM (
        SELECT lower(from_address) AS src, lower(to_address) AS dst, count(DISTINCT tx_hash) AS weight
        FROM l1_transactions
        WHERE src <> dst
        GROUP BY ALL
    )
),
nodes AS (
    SELECT address, count(*) OVER () AS n, address NOT IN (SELECT src FROM edges) AS is_dead_end
    FROM (SELECT src AS address FROM edges UNION SELECT dst FROM edges)
),
scores (iteration, address, n, is_dead_end, score) AS (
    SELECT 0, address, n, is_dead_end, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, address, n, is_dead_end,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(is_dead_end, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT dst, sum(score * part) AS received FROM scores JOIN edges ON src = address GROUP BY dst
    ) ON dst = address
    WHERE iteration < 20
)
SELECT address, score, address IN (SELECT lower(bidder) FROM opened) AS is_bidder
FROM scores
WHERE iteration = 20
