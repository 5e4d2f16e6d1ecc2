WITH published AS (SELECT * EXCLUDE (report_day, completed_at) FROM view_rows),
first_page AS (
    SELECT -inc_block_number AS newest_first, * FROM published ORDER BY ALL NULLS FIRST LIMIT 50
)
SELECT 1 AS page_number, 50 AS page_limit, (SELECT count(*) FROM published) AS total,
    row_number() OVER () AS position, * EXCLUDE (newest_first)
FROM first_page
