SELECT
    if(
        dispatch_timestamp > decay_end_timestamp,
        -1,
        least(10, 10 * (decay_end_timestamp - dispatch_timestamp) // (decay_end_timestamp - decay_start_timestamp))
    )::INT AS band,
    count(*) AS commitments,
    avg(is_slash::INT) AS slash_rate,
    coalesce(sum(bid), 0) AS total_bid_wei
FROM judged
WHERE decay_end_timestamp > decay_start_timestamp
GROUP BY band
