WITH entries AS (
    SELECT bid_hash, lower(committer) AS provider, min(dispatch_timestamp) AS dispatched FROM opened GROUP BY ALL
)
SELECT bid_hash,
    count(*) AS providers,
    list(provider ORDER BY dispatched, provider)[1] AS first_committer,
    list(provider ORDER BY dispatched, provider)[2] AS second_committer,
    list(dispatched ORDER BY dispatched)[2] - min(dispatched) AS lead_ms
FROM entries
GROUP BY bid_hash
HAVING count(*) > 1
