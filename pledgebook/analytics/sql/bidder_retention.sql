WITH activity AS (
    SELECT DISTINCT lower(bidder) AS bidder, date_trunc('week', epoch_ms(block_time))::DATE AS monday FROM opened
),
cohorts AS (
    SELECT bidder, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM activity
    GROUP BY bidder
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later,
    count(*) AS active_bidders, cohort_size, count(*) / cohort_size AS retention
FROM activity JOIN cohorts USING (bidder)
GROUP BY cohort_week, monday, cohort_size
