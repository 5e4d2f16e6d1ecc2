WITH bundles AS (
    SELECT commitment_index, target_block,
        [
            regexp_replace(lower(trim(piece, ' ')), '^(0x)?', '0x')
            FOR piece IN string_split(txn_hash, ',') IF trim(piece, ' ') <> ''
        ] AS hashes,
        [
            regexp_replace(lower(trim(piece, ' ')), '^(0x)?', '0x')
            FOR piece IN string_split(coalesce(reverting_tx_hashes, ''), ',') IF trim(piece, ' ') <> ''
        ] AS may_revert
    FROM last_opened
    WHERE contains(txn_hash, ',')
),
checked AS (
    SELECT commitment_index, member,
        EXISTS (FROM l1_transactions l WHERE l.tx_hash = member AND l.block_number = target_block) AS on_target,
        member IN (SELECT tx_hash FROM l1_transactions) AS has_landed,
        list_contains(may_revert, member) AS is_optional
    FROM (SELECT *, unnest(list_distinct(hashes)) AS member FROM bundles)
)
SELECT commitment_index,
    count(member) AS members,
    count(*) FILTER (on_target) AS in_target,
    count(*) FILTER (has_landed AND NOT on_target) AS elsewhere,
    count(*) FILTER (is_optional AND NOT on_target) AS excused,
    in_target + excused = members AS fulfilled
FROM bundles LEFT JOIN checked USING (commitment_index)
GROUP BY commitment_index
