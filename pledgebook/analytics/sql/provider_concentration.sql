WITH held AS (
    SELECT epoch_ms(block_time)::DATE AS "day", lower(committer) AS provider, count(*) AS n
    FROM last_unopened
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY "day") AS total,
        row_number() OVER biggest_first AS place, sum(n) OVER biggest_first AS together
    FROM held
    WINDOW biggest_first AS (PARTITION BY "day" ORDER BY n DESC, provider)
)
SELECT "day",
    sum(n)::BIGINT AS commitments,
    count(*) AS providers,
    arg_min(provider, place) AS top_committer,
    max(n / total) AS top_share,
    sum(pow(n / total, 2)) AS concentration,
    min(place) FILTER (2 * together > total) AS majority_providers
FROM ranked
GROUP BY "day"
