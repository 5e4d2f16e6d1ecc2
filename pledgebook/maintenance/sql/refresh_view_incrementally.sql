SELECT commitmentIndex AS commitment_index, committer, bid, isSlash AS is_slash, block_hash_l1,
    if(completed_at < TIMESTAMP '2025-04-10', 1, 2) AS refresh_number
FROM view_rows
