WITH asked AS (
    SELECT request_id, nullif(bid_hash, '') AS bid_hash, block_number_l1,
        coalesce(page_number, 1)::BIGINT AS page, coalesce(page_limit, 50) AS page_size,
        page >= 1 AND page_size BETWEEN 1 AND 100 AS is_valid
    FROM page_requests
),
matching AS (
    SELECT a.request_id, a.page, a.page_size,
        v.commitmentIndex AS commitment_index, v.inc_block_number AS target_block,
        row_number() OVER (PARTITION BY a.request_id ORDER BY v.inc_block_number DESC, v.commitmentIndex) AS position
    FROM asked a
    JOIN view_rows v ON (a.bid_hash IS NULL OR a.bid_hash = v.bidHash)
        AND (a.block_number_l1 IS NULL OR a.block_number_l1 = v.block_number_l1)
    WHERE a.is_valid
),
totals AS (SELECT request_id, count(*) AS total FROM matching GROUP BY request_id),
on_page AS (FROM matching WHERE position > (page - 1) * page_size AND position <= page * page_size)
SELECT request_id, coalesce(position, 0) AS position, if(is_valid, 'ok', 'invalid') AS status,
    if(is_valid, coalesce(total, 0), NULL) AS total, commitment_index, target_block
FROM asked LEFT JOIN totals USING (request_id) LEFT JOIN on_page USING (request_id)
