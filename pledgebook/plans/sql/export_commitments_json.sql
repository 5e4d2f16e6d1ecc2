SELECT commitmentIndex, isSlash, bid, to_l1, strftime("date", '%Y-%m-%dT%H:%M:%S.%f') AS "date",
    builder_graffiti, 37 AS field_count
FROM view_rows
