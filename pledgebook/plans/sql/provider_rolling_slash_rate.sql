WITH calendar AS (
    SELECT committer,
        unnest(generate_series(min(report_day), (SELECT max(report_day) FROM view_rows), INTERVAL 1 DAY))::DATE AS "day"
    FROM view_rows
    GROUP BY committer
)
SELECT c.committer, c."day",
    count(*) FILTER (report_day = c."day") AS preconf_count,
    count(*) FILTER (report_day = c."day" AND isSlash) AS slash_count,
    count(report_day) AS preconf_count_7d,
    avg(isSlash::INT) AS slash_rate_7d
FROM calendar c
LEFT JOIN view_rows v ON v.committer = c.committer AND report_day BETWEEN c."day" - 6 AND c."day"
GROUP BY c.committer, c."day"
