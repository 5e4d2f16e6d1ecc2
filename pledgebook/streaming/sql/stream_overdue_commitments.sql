SELECT commitment_index, opened_time, processed_time, if(processed_time IS NULL, 'waiting', 'late') AS status
FROM (SELECT commitment_index, min(block_time) AS opened_time FROM opened GROUP BY ALL)
LEFT JOIN (SELECT commitment_index, min(block_time) AS processed_time FROM processed GROUP BY ALL)
    USING (commitment_index)
WHERE opened_time + 3600000 < greatest((SELECT max(block_time) FROM opened), (SELECT max(block_time) FROM processed))
    AND (processed_time IS NULL OR processed_time > opened_time + 3600000)
