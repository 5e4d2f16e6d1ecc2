SELECT commitmentIndex AS commitment_index, committer, bidder, isSlash AS is_slash,
    inc_block_number AS target_block, block_number_l1, "date" AS opened_at, bid
FROM view_rows
