WITH RECURSIVE links AS (
    SELECT DISTINCT lower(bidder) AS a, lower(l.from_address) AS b FROM named JOIN l1_transactions l USING (tx_hash)
),
neighbours AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
bidders AS (SELECT DISTINCT lower(bidder) AS address FROM opened),
reachable (origin, address) AS (
    SELECT address, address FROM (FROM bidders UNION SELECT b FROM links)
    UNION
    SELECT origin, b FROM reachable JOIN neighbours ON a = address WHERE origin < b
),
clustered AS (SELECT address, min(origin) AS cluster_id FROM reachable GROUP BY address)
SELECT c.address, cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(b.address) OVER (PARTITION BY cluster_id) AS cluster_bidders
FROM clustered c LEFT JOIN bidders b ON b.address = c.address
