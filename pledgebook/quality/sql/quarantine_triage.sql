SELECT event_name, block_number, log_index,
    count(*) FILTER (fields IS NULL) AS unreadable_deliveries,
    min(delivery_id) FILTER (fields IS NOT NULL) AS readable_delivery_id,
    if(count(fields) = 0, 'lost', 'recovered') AS status
FROM deliveries
GROUP BY event_name, block_number, log_index
HAVING count(fields) < count(*)
