WITH RECURSIVE reached (address, hops, nearest_bidder) USING KEY (address) AS (
    SELECT DISTINCT lower(bidder), 0, lower(bidder) FROM judged WHERE is_slash
    UNION ALL
    SELECT lower(to_address), min(hops) + 1, min(nearest_bidder)
    FROM reached JOIN l1_transactions ON lower(from_address) = address
    WHERE lower(to_address) NOT IN (SELECT address FROM recurring.reached)
    GROUP BY lower(to_address)
)
FROM reached
